SELECT water_data_id, sent_at, reading, TRY_CAST(text AS DOUBLE) AS value
FROM {{water_decode}} UNPIVOT (text FOR reading IN (COLUMNS(* EXCLUDE (water_data_id, sent_at))))
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AND isfinite(value)
