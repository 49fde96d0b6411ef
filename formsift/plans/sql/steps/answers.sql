-- One row per response and question.
SELECT row_id, label, question, answer
FROM responses UNPIVOT INCLUDE NULLS (answer FOR question IN (q1, q2, q3, q4, q5, q6, q7, q8))
