SELECT id,
    count(*) AS n_rows,
    count(DISTINCT label) AS n_labels,
    count(*) - count(DISTINCT [q1, q2, q3, q4, q5, q6, q7, q8, label]) AS n_repeats,
    min(row_id) AS first_row_id
FROM responses
WHERE id IS NOT NULL
GROUP BY id
