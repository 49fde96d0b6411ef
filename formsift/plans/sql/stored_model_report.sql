WITH predictions AS (SELECT 'forest' AS model, * FROM $forest_score UNION ALL SELECT 'mlp', * FROM $mlp_score),
judged AS (
    SELECT model, 'all' AS split, label, predicted
    FROM predictions JOIN responses USING (row_id)
    WHERE label IS NOT NULL
)
SELECT * EXCLUDE (split) FROM $report_lines
