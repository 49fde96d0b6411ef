WITH texts AS (
    SELECT *, ARRAY(SELECT word FROM stop_words) AS ignored
    FROM $fill_blank_answers UNPIVOT (answer FOR question IN (q1, q2, q3, q4, q5, q6, q7, q8))
)
SELECT row_id, question,
    list_filter(regexp_extract_all(lower(answer), '[\pL\pN_]+'), lambda token: NOT list_contains(ignored, token))
        AS tokens
FROM texts
