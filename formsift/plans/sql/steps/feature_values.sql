SELECT row_id, label, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS value
FROM $response_features
