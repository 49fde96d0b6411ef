WITH texts AS (SELECT row_id, question, answer AS text FROM $answers WHERE question IN ('q2', 'q4'))
SELECT row_id, max(text) FILTER (question = 'q2') AS q2_text, max(text) FILTER (question = 'q4') AS q4_text
FROM $spelled_in_digits
GROUP BY row_id
