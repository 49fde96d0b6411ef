SELECT study_id, hidden, rate, epochs, batch_size,
    first(run ORDER BY train_accuracy DESC, run) AS best_run, max(train_accuracy) AS best_accuracy,
    first(run ORDER BY train_accuracy, run) AS worst_run, min(train_accuracy) AS worst_accuracy
FROM trial_log
WHERE NOT isnan(train_accuracy)
GROUP BY ALL
