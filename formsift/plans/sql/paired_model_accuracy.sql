WITH latest AS (
    SELECT model, row_id, predicted, label = predicted AS correct
    FROM $logged_predictions
    WHERE label IS NOT NULL AND predicted IS NOT NULL
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model, row_id)
)
SELECT a.model AS model_a, b.model AS model_b,
    count(*) AS n_shared,
    count(*) FILTER (a.predicted = b.predicted) AS n_same_prediction,
    count(*) FILTER (a.correct AND b.correct) AS n_both_correct,
    count(*) FILTER (a.correct AND NOT b.correct) AS n_only_a_correct,
    count(*) FILTER (b.correct AND NOT a.correct) AS n_only_b_correct,
    avg(a.correct::INTEGER) AS accuracy_a,
    avg(b.correct::INTEGER) AS accuracy_b
FROM latest AS a JOIN latest AS b ON a.row_id = b.row_id AND a.model < b.model
GROUP BY a.model, b.model
