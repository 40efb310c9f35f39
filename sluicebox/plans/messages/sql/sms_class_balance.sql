SELECT
    label, if(label = 1, 'spam', 'ham') AS label_name, count(*) AS messages,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage,
    CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS size_rank
FROM {{sms_dedupe_encode}}
GROUP BY label
