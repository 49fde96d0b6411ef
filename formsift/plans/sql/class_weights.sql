SELECT label, count(*) AS n_rows, avg(count(*)) OVER () / count(*) AS weight
FROM responses
WHERE label IS NOT NULL
GROUP BY label
