SELECT
    context, next_char, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY context) AS probability
FROM (SELECT right(context, unnest(range(9))) AS context, next_char FROM {{spam_char_windows}})
GROUP BY context, next_char
