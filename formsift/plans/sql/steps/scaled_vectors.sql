-- The rows of "vectors", filled and scaled by the statistics of the responses.
SELECT row_id, list((coalesce(value, fill_value) - mean) / divisor ORDER BY feature_index) AS features
FROM (SELECT row_id, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS value FROM vectors)
JOIN $feature_scaler USING (feature_index)
GROUP BY row_id
