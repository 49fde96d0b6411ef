SELECT model, split, label, food AS predicted,
    count(*) FILTER (chosen = food) AS n_rows,
    n_rows / count(*) AS share
FROM (
    SELECT model, split, label, predicted AS chosen, unnest(['Pizza', 'Shawarma', 'Sushi']) AS food
    FROM $logged_predictions
    WHERE label IS NOT NULL AND predicted IS NOT NULL
)
GROUP BY model, split, label, food
