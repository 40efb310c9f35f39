WITH corrections AS (
    SELECT
        word AS cased,
        if(regexp_full_match(word, '\p{Lu}\p{Ll}*'), upper(corrected[1]) || corrected[2:], corrected) AS spelled
    FROM {{cased_corrections}}
), uses AS MATERIALIZED (
    SELECT msg_id, place, regexp_replace(spelled, '[^[:ascii:]]', '', 'g') AS token
    FROM {{message_words}}
    JOIN corrections USING (cased)
)
SELECT * FROM {{lemmatised_lists}}
