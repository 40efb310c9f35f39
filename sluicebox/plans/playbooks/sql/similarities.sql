WITH asked AS MATERIALIZED (
    SELECT question_id, CAST(prompt_embedding AS DOUBLE[]) AS a, sqrt(list_sum([x * x FOR x IN a])) AS a_norm
    FROM questions
    WHERE len([x FOR x IN prompt_embedding IF isfinite(x)]) = nullif(len(prompt_embedding), 0)
), known AS MATERIALIZED (
    SELECT kb_id, CAST(vector AS DOUBLE[]) AS b, sqrt(list_sum([x * x FOR x IN b])) AS b_norm
    FROM (SELECT kb_id, embedded_response_description AS vector FROM playbooks)
    WHERE len([x FOR x IN vector IF isfinite(x)]) = nullif(len(vector), 0)
)
SELECT question_id, kb_id, coalesce(list_dot_product(a, b) / nullif(a_norm * b_norm, 0), 0) AS similarity
FROM asked
JOIN known ON len(a) = len(b)
