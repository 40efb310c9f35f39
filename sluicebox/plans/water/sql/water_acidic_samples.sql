SELECT sample_id, TRY_CAST(ph AS DOUBLE) AS ph_value, * EXCLUDE (sample_id)
FROM water_samples
WHERE regexp_full_match(ph, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(ph_value) AND ph_value < 7
