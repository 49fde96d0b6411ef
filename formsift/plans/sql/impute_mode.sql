WITH modes AS (
    SELECT question, first(answer ORDER BY n_rows DESC, answer) AS commonest
    FROM (SELECT question, answer, count(*) AS n_rows FROM $answers WHERE answer IS NOT NULL GROUP BY ALL)
    GROUP BY question
),
filled AS (
    SELECT row_id, question, coalesce(answer, commonest, '0') AS answer FROM $answers LEFT JOIN modes USING (question)
)
SELECT * FROM filled PIVOT (first(answer) FOR question IN ('q1', 'q2', 'q3', 'q4', 'q5', 'q6', 'q7', 'q8'))
