-- Each message's lemmas, from the corrected tokens in the enclosing statement's table "uses".
SELECT
    msg_id, label, coalesce(list(coalesce(lemma, token) ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
FROM {{sms_dedupe_encode}}
LEFT JOIN (
    SELECT * FROM uses WHERE token <> '' AND token NOT IN (SELECT word FROM lexicon WHERE is_stop)
) USING (msg_id)
LEFT JOIN {{lemmas_of_tokens}} USING (token)
GROUP BY ALL
