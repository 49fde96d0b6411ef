WITH RECURSIVE nonzero AS MATERIALIZED (
    SELECT * FROM (
        SELECT row_id, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features) AS value
        FROM $forest_vectors
    )
    WHERE value <> 0
),
walk AS (
    SELECT row_id, unnest(ARRAY(SELECT DISTINCT tree FROM forest_nodes)) AS tree, 0::BIGINT AS node FROM responses
    UNION ALL
    SELECT row_id, tree, if(coalesce(value, 0) <= threshold, left_node, right_node)
    FROM walk JOIN forest_nodes USING (tree, node) LEFT JOIN nonzero USING (row_id, feature_index)
    WHERE feature_index >= 0
),
votes AS (
    SELECT row_id,
        [avg(class_weights[1] / list_sum(class_weights)),
         avg(class_weights[2] / list_sum(class_weights)),
         avg(class_weights[3] / list_sum(class_weights))] AS probabilities
    FROM walk JOIN forest_nodes USING (tree, node)
    WHERE feature_index = -1
    GROUP BY row_id
)
SELECT row_id, probabilities,
    list_filter(['Pizza', 'Shawarma', 'Sushi'], lambda food, i: list_max(probabilities) - probabilities[i] <= 1e-9)[1]
        AS predicted
FROM votes
