SELECT row_id, label, q1, q2, q3, q4, q5, q6, q7, q8 FROM responses WHERE label IS NOT NULL
