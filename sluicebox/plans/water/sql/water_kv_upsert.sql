SELECT * EXCLUDE (sent_at) FROM {{water_decode}}
