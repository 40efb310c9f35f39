SELECT
    label,
    CAST(row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, min([msg_id, place])) AS INTEGER) AS term_rank,
    word, count(*) AS frequency
FROM (SELECT label, msg_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS place FROM {{sms_normalize}})
GROUP BY label, word
QUALIFY term_rank <= 30
