WITH places AS (
    SELECT study_id, unnest(range(810)) AS place
    FROM (SELECT DISTINCT study_id FROM trial_log WHERE study_kind = 'sweep')
),
owed AS (
    SELECT study_id,
        (place // 10 + 1)::INTEGER AS config_id,
        (place % 10 + 1)::INTEGER AS run,
        [50, 100, 200][place // 270 + 1] AS hidden,
        [1e-4, 1e-3, 1e-2][place // 90 % 3 + 1] AS rate,
        [50, 100, 200][place // 30 % 3 + 1] AS epochs,
        [16, 32, 64][place // 10 % 3 + 1] AS batch_size
    FROM places
)
SELECT study_id, config_id, run, hidden, rate, epochs, batch_size, count(DISTINCT trial_id) AS n_failed
FROM owed LEFT JOIN trial_log USING (study_id, run, hidden, rate, epochs, batch_size)
GROUP BY ALL
HAVING count(*) FILTER (NOT isnan(validation_accuracy)) = 0
