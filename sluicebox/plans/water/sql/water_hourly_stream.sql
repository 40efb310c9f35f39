SELECT
    to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS records, count(reason) AS malformed,
    count(*) FILTER (reason IS NULL AND regexp_full_match(coalesce(ph, ''), '[\t-\r\x{85}\pZ]*')) AS blank_ph,
    count(*) FILTER (value < 7) AS acidic, avg(value) AS mean_ph
FROM {{checked_records}}
LEFT JOIN (SELECT water_data_id, ph FROM {{water_decode}}) USING (water_data_id)
LEFT JOIN (SELECT water_data_id, value FROM {{numeric_readings}} WHERE reading = 'ph') USING (water_data_id)
GROUP BY ALL
