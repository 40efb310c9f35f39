SELECT
    msg_id, label, count(token) AS all_tokens,
    coalesce(list(embedding ORDER BY place) FILTER (word IS NOT NULL), []) AS vectors,
    (SELECT max(len(embedding)) FROM word_vectors) AS size
FROM {{sms_dedupe_encode}}
LEFT JOIN {{message_tokens}} USING (msg_id, label)
LEFT JOIN word_vectors ON word = token
GROUP BY msg_id, label
