SELECT
    kb_id, count(hit_rank) AS times_retrieved, count(*) FILTER (hit_rank = 1) AS times_first,
    avg(similarity) AS mean_similarity, max(asked_at) AS last_asked_at
FROM playbooks
LEFT JOIN {{playbook_top_matches}} USING (kb_id)
LEFT JOIN questions USING (question_id)
GROUP BY kb_id
