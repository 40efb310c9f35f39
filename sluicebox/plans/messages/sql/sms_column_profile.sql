WITH cells AS (
    SELECT unnest(['v1', 'v2', 'v3', 'v4', 'v5']) AS column_name, unnest([v1, v2, v3, v4, v5]) AS value
    FROM sms_messages
), commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, top_value) = 1
)
SELECT
    column_name, count(value) AS filled, count(*) - count(value) AS missing,
    count(DISTINCT value) AS distinct_values, top_value, top_count
FROM cells
LEFT JOIN commonest USING (column_name)
GROUP BY ALL
