-- Compares each unknown word with every listed word of about its length and letters.
-- The distance counts bytes, hence the '?' for characters outside ASCII.
WITH words AS (
    SELECT
        *,
        length(word) = 1 OR regexp_full_match(word, '\p{Nd}+')
            OR word IN (SELECT word FROM lexicon WHERE frequency IS NOT NULL) AS settled
    FROM (SELECT cased AS word, count(*) AS occurrences FROM {{message_words}} GROUP BY 1)
), letter_sets AS MATERIALIZED (
    SELECT *, list_bit_or([CAST(1 AS BIGINT) << (unicode(letter) % 61) FOR letter IN split(word, '')]) AS letters
    FROM (
        SELECT word, NULL AS frequency FROM words WHERE NOT settled
        UNION ALL
        SELECT word, frequency FROM lexicon WHERE frequency IS NOT NULL
    )
), distances AS MATERIALIZED (
    SELECT
        given.word, listed.word AS known, listed.frequency,
        damerau_levenshtein(regexp_replace(given.word, '[^[:ascii:]]', '?', 'g'), listed.word) AS distance
    FROM (SELECT *, length(word) + unnest(range(-2, 3)) AS size FROM letter_sets WHERE frequency IS NULL) AS given
    JOIN letter_sets AS listed ON length(listed.word) = size AND listed.frequency IS NOT NULL
    WHERE bit_count(given.letters & ~listed.letters) <= 2 AND bit_count(listed.letters & ~given.letters) <= 2
), best AS (
    SELECT *
    FROM distances
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, frequency DESC, known DESC) = 1
)
SELECT word, occurrences, coalesce(known, word) AS corrected, CAST(if(settled, 0, distance) AS INTEGER) AS edits
FROM words
LEFT JOIN best USING (word)
