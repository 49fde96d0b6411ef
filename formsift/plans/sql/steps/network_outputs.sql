-- What the stored network makes of the "features" of the rows of "inputs".
WITH units AS (
    SELECT tensor[2] AS layer, out_index,
        list(weight ORDER BY in_index) FILTER (tensor[1] = 'w') AS weights,
        sum(weight) FILTER (tensor[1] = 'b') AS bias
    FROM network_weights
    GROUP BY ALL
),
hidden AS (
    SELECT row_id, list(greatest(list_dot_product(weights, features) + bias, 0) ORDER BY out_index) AS activations
    FROM inputs JOIN units ON layer = '1'
    GROUP BY row_id
),
outputs AS (
    SELECT row_id, list(list_dot_product(weights, activations) + bias ORDER BY out_index) AS logits
    FROM hidden JOIN units ON layer = '2'
    GROUP BY row_id
)
SELECT row_id, probabilities, predicted FROM $softmax
