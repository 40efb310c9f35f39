SELECT question_id, hit_rank, kb_id, similarity, incident
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, kb_id) AS INTEGER) AS hit_rank
    FROM {{similarities}}
    QUALIFY hit_rank <= 4
)
JOIN playbooks USING (kb_id)
