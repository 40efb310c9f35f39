WITH uses AS {{message_tokens}}
SELECT token, count(*) AS occurrences, coalesce(lemma, token) AS lemma
FROM uses
LEFT JOIN {{lemmas_of_tokens}} USING (token)
GROUP BY ALL
