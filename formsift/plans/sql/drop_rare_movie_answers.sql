SELECT row_id, lower(q5) AS movie, label
FROM responses
QUALIFY q5 IS NULL OR count(*) OVER (PARTITION BY lower(q5)) > 1
