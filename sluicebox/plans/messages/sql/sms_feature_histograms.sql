SELECT
    feature, label, bin, low + bin * (high - low) / 20 AS bin_low, low + (bin + 1) * (high - low) / 20 AS bin_high,
    count(*) AS messages
FROM (
    SELECT *, CAST(if(high > low, least(19, floor(20 * (value - low) / (high - low) + 1e-9)), 0) AS INTEGER) AS bin
    FROM {{feature_values}}
)
GROUP BY ALL
