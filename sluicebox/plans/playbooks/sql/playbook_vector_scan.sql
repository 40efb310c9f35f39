SELECT
    kb_id, CAST(len(vector) AS INTEGER) AS dimensions,
    CASE
        WHEN vector IS NULL OR len(vector) = 0 THEN 'missing'
        WHEN len([x FOR x IN vector IF isfinite(x)]) < len(vector) THEN 'invalid'
        WHEN len([x FOR x IN vector IF x <> 0]) = 0 THEN 'zero'
        ELSE 'ok'
    END AS status,
    CASE WHEN status IN ('zero', 'ok') THEN sqrt(list_sum([x * x FOR x IN vector])) END AS norm
FROM (SELECT kb_id, CAST(embedded_response_description AS DOUBLE[]) AS vector FROM playbooks)
