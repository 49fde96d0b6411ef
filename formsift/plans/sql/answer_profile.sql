SELECT question,
    count(*) AS n_rows,
    count(*) - count(answer) AS n_null,
    count(*) FILTER (regexp_full_match(answer, '[\t-\r\x85\pZ]*')) AS n_blank,
    count(DISTINCT answer) AS n_distinct,
    max(length(answer))::INTEGER AS max_length
FROM $answers
GROUP BY question
