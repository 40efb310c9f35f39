SELECT sample_id, CAST(row_number() OVER (ORDER BY sample_id) AS INTEGER) AS line_no, * EXCLUDE (sample_id)
FROM water_samples
QUALIFY line_no <= 60
