SELECT msg_id, label, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
FROM {{sms_dedupe_encode}}
LEFT JOIN {{message_tokens}} USING (msg_id, label)
GROUP BY ALL
