SELECT question, token,
    row_number() OVER (ORDER BY question, token) - 1 AS token_index,
    count(DISTINCT row_id) AS n_rows,
    count(*) AS n_occurrences
FROM $tokens
GROUP BY question, token
