-- The lemma of each token in the enclosing statement's table "uses".
SELECT token, candidate AS lemma
FROM (
    SELECT token, unnest(if(irregular_base IS NOT NULL, [token, irregular_base], [
        token,
        regexp_replace(token, 's$', ''),
        regexp_replace(token, 'ses$', 's'),
        regexp_replace(token, 'ves$', 'f'),
        regexp_replace(token, 'xes$', 'x'),
        regexp_replace(token, 'zes$', 'z'),
        regexp_replace(token, 'ches$', 'ch'),
        regexp_replace(token, 'shes$', 'sh'),
        regexp_replace(token, 'men$', 'man'),
        regexp_replace(token, 'ies$', 'y')
    ])) AS candidate
    FROM (SELECT DISTINCT token FROM uses)
    LEFT JOIN lexicon ON word = token
)
WHERE candidate IN (SELECT word FROM lexicon WHERE is_noun)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(candidate), candidate <> token, candidate) = 1
