SELECT study_id, hidden, rate, epochs, batch_size, split,
    count(*) AS n_runs,
    list(accuracy ORDER BY run, trial_id) AS accuracies,
    avg(accuracy) AS mean_accuracy,
    if(min(accuracy) = max(accuracy), 0, stddev_pop(accuracy)) AS std_accuracy
FROM (SELECT DISTINCT * FROM trial_log) UNPIVOT (
    accuracy FOR split IN (train_accuracy AS train, validation_accuracy AS validation, test_accuracy AS test)
)
WHERE NOT isnan(accuracy)
GROUP BY ALL
