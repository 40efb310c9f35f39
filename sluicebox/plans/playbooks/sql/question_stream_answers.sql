SELECT
    question_id, asked_at,
    CASE
        WHEN prompt IS NULL THEN 'no_prompt'
        WHEN (len([x FOR x IN prompt_embedding IF isfinite(x)]) = nullif(len(prompt_embedding), 0)) IS NOT TRUE
            THEN 'no_embedding'
        WHEN model_prompt IS NULL THEN 'no_match'
        WHEN length(model_prompt) > 8000 THEN 'model_error'
        ELSE 'ok'
    END AS status,
    if(model_prompt IS NULL, [], matches) AS kb_ids,
    CASE WHEN status = 'ok' THEN array_to_string(regexp_extract_all(model_prompt, '[^\t-\r ]+')[-250:], ' ') END
        AS answer
FROM questions
LEFT JOIN {{question_prompts}} USING (question_id)
LEFT JOIN (
    SELECT question_id, list(kb_id ORDER BY hit_rank) AS matches FROM {{playbook_top_matches}} GROUP BY question_id
) USING (question_id)
