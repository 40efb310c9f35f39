SELECT msg_id, CAST(v1 = 'spam' AS INTEGER) AS label, v2 AS message
FROM sms_messages
WHERE v1 IN ('ham', 'spam') AND v2 IS NOT NULL
