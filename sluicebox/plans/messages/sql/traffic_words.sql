SELECT msg_id, label, place, cased, lower(cased) AS word
FROM (
    SELECT msg_id, label, unnest(runs) AS cased, unnest(range(len(runs))) AS place
    FROM (SELECT *, regexp_extract_all(message, '[\pL\pN]+(?:-[\pL\pN]+)*') AS runs FROM {{labelled_traffic}})
)
WHERE NOT contains(cased, '-')
