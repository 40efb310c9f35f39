WITH variables AS (
    SELECT msg_id, feature, value FROM {{feature_values}}
    UNION ALL
    SELECT msg_id, 'label', label FROM {{sms_dedupe_encode}}
)
SELECT x.feature AS variable_x, y.feature AS variable_y, nullif(corr(x.value, y.value), 'NaN') AS correlation
FROM variables AS x
JOIN variables AS y USING (msg_id)
GROUP BY ALL
