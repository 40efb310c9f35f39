SELECT * FROM {{traffic_words}} SEMI JOIN {{sms_dedupe_encode}} USING (msg_id)
