SELECT msg_id, array_to_string(tokens, ' ') AS text FROM {{sms_clean_tokens}} WHERE label = 1
