SELECT question, if(question IN ('q5', 'q6'), lower(answer), answer) AS answer, count(*) AS n_rows
FROM $answers
WHERE answer IS NOT NULL
GROUP BY 1, 2
