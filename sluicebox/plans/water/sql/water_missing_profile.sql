SELECT
    reading, count(*) FILTER (blank) AS blank_count, count(value) AS numeric_count,
    count(*) - blank_count - numeric_count AS other_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
    SELECT
        reading,
        regexp_full_match(coalesce(text, ''), '[\t-\r\x{85}\pZ]*') AS blank,
        CASE
            WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
        END AS value
    FROM water_samples UNPIVOT INCLUDE NULLS (text FOR reading IN (COLUMNS(* EXCLUDE (sample_id))))
)
GROUP BY reading
