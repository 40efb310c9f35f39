SELECT
    label, token, count(*) AS occurrences,
    CAST(sum(count(*)) OVER (PARTITION BY label) AS BIGINT) AS class_tokens,
    occurrences / class_tokens AS token_share
FROM {{message_tokens}}
GROUP BY label, token
