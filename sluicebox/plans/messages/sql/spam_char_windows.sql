WITH windows AS (
    SELECT
        msg_id, CAST(start AS INTEGER) AS start_index, text[start + 1:start + 8] AS context,
        text[start + 9] AS next_char,
        (SELECT list(symbol ORDER BY char_code) FROM {{spam_char_dictionary}}) AS alphabet
    FROM (SELECT *, unnest(range(length(text) - 8)) AS start FROM {{spam_texts}})
)
SELECT
    msg_id, start_index, context, next_char,
    CAST([t * len(alphabet) + list_position(alphabet, context[t + 1]) - 1 FOR t IN range(8)] AS INTEGER[])
        AS hot_indices,
    list_position(alphabet, next_char) - 1 AS next_code
FROM windows
