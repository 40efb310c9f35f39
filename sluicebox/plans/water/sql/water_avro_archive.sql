SELECT *
FROM (SELECT * EXCLUDE (water_data_id, sent_at) FROM {{water_decode}})
WHERE COLUMNS(*) IS NOT NULL
