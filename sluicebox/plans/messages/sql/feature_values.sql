SELECT *, min(value) OVER (PARTITION BY feature) AS low, max(value) OVER (PARTITION BY feature) AS high
FROM (
    SELECT
        msg_id, label, unnest(range(6)) AS place,
        unnest(['char_count', 'word_count', 'sentence_count', 'capital_ratio', 'symbol_repetition', 'digit_ratio'])
            AS feature,
        unnest([char_count, word_count, sentence_count, capital_ratio, symbol_repetition, digit_ratio]) AS value
    FROM {{sms_text_features}}
)
