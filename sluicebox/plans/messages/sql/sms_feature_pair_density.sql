WITH binned AS (
    SELECT *, CAST(if(high > low, least(9, floor(10 * (value - low) / (high - low) + 1e-9)), 0) AS INTEGER) AS bin
    FROM {{feature_values}}
)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.label, x.bin AS bin_x, y.bin AS bin_y, count(*) AS messages
FROM binned AS x
JOIN binned AS y ON x.msg_id = y.msg_id AND x.place < y.place
GROUP BY ALL
