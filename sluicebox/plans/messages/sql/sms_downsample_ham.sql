WITH ham AS (SELECT * FROM {{sms_vocabulary_flags}} WHERE label = 0)
SELECT *
FROM {{sms_clean_tokens}}
WHERE msg_id NOT IN (
    SELECT msg_id
    FROM ham
    WHERE all_in_spam OR all_rare
    QUALIFY row_number() OVER (ORDER BY msg_id) <= least(1500, (SELECT count(*) // 2 FROM ham))
)
