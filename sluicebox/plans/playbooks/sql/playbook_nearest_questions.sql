SELECT kb_id, hit_rank, question_id, similarity, prompt
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY kb_id ORDER BY similarity DESC, question_id) AS INTEGER) AS hit_rank
    FROM {{similarities}}
    QUALIFY hit_rank <= 6
)
JOIN questions USING (question_id)
