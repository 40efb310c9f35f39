SELECT
    msg_id, label,
    CAST(len(vectors) AS INTEGER) AS known_tokens,
    CAST(all_tokens - len(vectors) AS INTEGER) AS unknown_tokens,
    [coalesce(list_sum([vector[i + 1] FOR vector IN vectors]) / len(vectors), 0) FOR i IN range(size)] AS mean_vector
FROM {{message_vectors}}
