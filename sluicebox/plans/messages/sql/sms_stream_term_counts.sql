SELECT label, token, count(*) AS occurrences, min(msg_id) AS first_msg_id
FROM {{traffic_tokens}}
GROUP BY ALL
