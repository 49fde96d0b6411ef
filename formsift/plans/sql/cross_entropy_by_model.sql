SELECT model, split,
    count(*) AS n_rows,
    count(*) FILTER (p < 1e-15) AS n_floored,
    avg(-ln(greatest(p, 1e-15))) AS mean_loss
FROM (SELECT *, probabilities[list_position(['Pizza', 'Shawarma', 'Sushi'], label)] AS p FROM $logged_predictions)
WHERE p IS NOT NULL
GROUP BY model, split
