SELECT water_data_id, sent_at, reason, payload FROM {{checked_records}} WHERE reason IS NOT NULL
