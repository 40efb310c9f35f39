SELECT min(msg_id) AS msg_id, label, message, count(*) AS copies
FROM {{labelled_traffic}}
GROUP BY label, message
