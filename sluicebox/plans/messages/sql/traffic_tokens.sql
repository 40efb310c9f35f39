SELECT msg_id, label, place, regexp_replace(word, '[^[:ascii:]]', '', 'g') AS token
FROM {{traffic_words}}
WHERE token <> '' AND token NOT IN (SELECT word FROM lexicon WHERE is_stop)
