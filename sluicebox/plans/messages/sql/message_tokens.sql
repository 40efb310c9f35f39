SELECT * FROM {{traffic_tokens}} SEMI JOIN {{sms_dedupe_encode}} USING (msg_id)
