-- The classification report of the rows of "judged", per model and split.
WITH subjects AS (SELECT DISTINCT model, split, unnest([label, predicted]) AS subject FROM judged),
classes AS (
    SELECT model, split, subject,
        count(*) FILTER (label = subject) AS support,
        count(*) FILTER (label = subject AND predicted = subject) AS n_correct,
        coalesce(n_correct / nullif(count(*) FILTER (predicted = subject), 0), 0) AS p,
        coalesce(n_correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM judged JOIN subjects USING (model, split)
    GROUP BY model, split, subject
),
overall AS (
    SELECT model, split, sum(support)::BIGINT AS n_rows, sum(n_correct) / sum(support) AS accuracy,
        [avg(p), avg(r), avg(f1)] AS macro,
        [weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support)] AS weighted
    FROM classes
    GROUP BY model, split
)
SELECT model, split, subject, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL SELECT model, split, 'accuracy', accuracy, accuracy, accuracy, n_rows FROM overall
UNION ALL SELECT model, split, 'macro avg', macro[1], macro[2], macro[3], n_rows FROM overall
UNION ALL SELECT model, split, 'weighted avg', weighted[1], weighted[2], weighted[3], n_rows FROM overall
