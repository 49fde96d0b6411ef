SELECT model, split,
    count(*) FILTER (label IS NOT NULL AND predicted IS NOT NULL) AS n_rows,
    count(*) - n_rows AS n_skipped,
    count(*) FILTER (label = predicted) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy
FROM $logged_predictions
GROUP BY model, split
