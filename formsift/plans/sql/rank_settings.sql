WITH means AS (
    SELECT study_id, hidden, rate, epochs, batch_size, count(*) AS n_runs, avg(validation_accuracy) AS mean_accuracy
    FROM (SELECT DISTINCT * FROM trial_log)
    WHERE study_kind = 'sweep' AND NOT isnan(validation_accuracy)
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (
        PARTITION BY study_id ORDER BY round(mean_accuracy, 9) DESC, hidden, rate, epochs, batch_size
    ))::INTEGER AS place,
    place = 1 AS is_best
FROM means
