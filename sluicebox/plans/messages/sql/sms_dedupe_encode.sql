SELECT msg_id, label, message FROM {{sms_stream_merge}}
