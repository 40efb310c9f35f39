SELECT
    msg_id, label, CAST(len(vectors) AS INTEGER) AS known_tokens,
    [[CAST(0 AS FLOAT) FOR i IN range(size)] FOR gap IN range(longest - len(vectors))] || vectors AS padded
FROM (SELECT *, max(len(vectors)) OVER () AS longest FROM {{message_vectors}})
