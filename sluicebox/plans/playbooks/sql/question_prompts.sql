WITH contexts AS (
    SELECT
        question_id, CAST(count(*) AS INTEGER) AS hits,
        string_agg(
            'For the considered incident ' || coalesce(playbooks.incident, 'None')
                || ' it is recommended to do the following: ' || coalesce(incident_response_steps, 'None'),
            E'\n' ORDER BY hit_rank
        ) AS context
    FROM {{playbook_top_matches}}
    JOIN playbooks USING (kb_id)
    GROUP BY question_id
)
SELECT
    contexts.*,
    concat_ws(
        E'\n', 'Answer this question:', prompt, 'by analyzing and synthesizing the following information:', context,
        'and justify your choice of recommendation briefly after you give the recommendations.'
    ) AS model_prompt
FROM contexts
JOIN questions USING (question_id)
WHERE prompt IS NOT NULL
