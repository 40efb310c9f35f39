WITH uses AS MATERIALIZED (
    SELECT msg_id, place, regexp_replace(corrected, '[^[:ascii:]]', '', 'g') AS token
    FROM {{message_words}}
    JOIN {{sms_spell_corrections}} USING (word)
)
SELECT
    *,
    len([token FOR token IN tokens IF regexp_full_match(token, '[0-9]+')]) / greatest(len(tokens), 1)
        AS digit_token_ratio
FROM {{lemmatised_lists}}
