SELECT
    label, feature, count(*) AS messages, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM {{feature_values}}
GROUP BY ALL
