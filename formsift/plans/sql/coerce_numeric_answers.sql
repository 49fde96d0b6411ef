WITH numbers AS (
    SELECT row_id, question,
        try_cast(
            regexp_extract(answer, '\A[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*\z', 1)
            AS DOUBLE
        ) AS number
    FROM $answers
    WHERE question IN ('q1', 'q2', 'q4')
)
SELECT row_id, question, if(isfinite(number), number, NULL) AS parsed, coalesce(parsed, 0) AS filled FROM numbers
