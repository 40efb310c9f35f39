WITH counted AS (
    SELECT
        *,
        regexp_replace(message, '[\t-\r\x{85}\pZ]', ' ', 'g') AS spaced,
        regexp_extract_all(message, '[[:punct:]]') AS marks,
        len(regexp_extract_all(message, '\p{Lu}')) AS capitals,
        len(regexp_extract_all(message, '\pL')) AS letters,
        len(regexp_extract_all(message, '\p{Nd}')) AS digits,
        len(regexp_extract_all(message, '[\pL\pN]')) AS alphanumerics
    FROM {{sms_dedupe_encode}}
)
SELECT
    msg_id, label,
    CAST(length(message) AS INTEGER) AS char_count,
    CAST(len(regexp_extract_all(spaced, '[\pL\pN]+(?:-[\pL\pN]+)*|[^ ]')) AS INTEGER) AS word_count,
    CAST(len([piece FOR piece IN regexp_split_to_array(spaced, '[.!?]+ ') IF trim(piece, ' ') <> '']) AS INTEGER)
        AS sentence_count,
    if(letters > 0, capitals / letters, 0) AS capital_ratio,
    if(len(marks) > 0, len(marks) / len(list_distinct(marks)), 0) AS symbol_repetition,
    if(alphanumerics > 0, digits / alphanumerics, 0) AS digit_ratio
FROM counted
