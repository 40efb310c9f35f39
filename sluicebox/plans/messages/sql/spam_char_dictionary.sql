SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) - 1 AS INTEGER) AS char_code, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '.')) AS symbol FROM {{spam_texts}})
GROUP BY symbol
