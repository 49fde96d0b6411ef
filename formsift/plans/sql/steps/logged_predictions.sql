WITH outputs AS (SELECT * REPLACE (coalesce(split, 'unknown') AS split) FROM model_scores)
SELECT * FROM $softmax
