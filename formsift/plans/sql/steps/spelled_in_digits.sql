-- The rows of "texts", with "text" in lower case and its number words as digits.
WITH words AS (
    SELECT *,
        ['two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten', 'eleven', 'twelve', 'thirteen',
         'fourteen', 'fifteen', 'sixteen', 'seventeen', 'eighteen', 'nineteen', 'twenty'] AS small,
        ['thirty', 'forty', 'fifty', 'sixty', 'seventy', 'eighty', 'ninety', 'hundred'] AS tens
    FROM texts
),
first_pass AS (
    SELECT * REPLACE (
        list_reduce(list_prepend(lower(text), small), lambda so_far, word: if(
            list_position(small, word) < 10 AND so_far[strpos(so_far, word) + length(word)] = 't',
            so_far,
            replace(so_far, word, (list_position(small, word) + 1)::VARCHAR)
        )) AS text)
    FROM words
)
SELECT * EXCLUDE (small, tens) REPLACE (
    list_reduce(list_prepend(text, tens), lambda so_far, word: if(
        contains(so_far, word),
        replace(so_far, small[list_position(tens, word)], (20 + 10 * list_position(tens, word))::VARCHAR),
        so_far
    )) AS text)
FROM first_pass
