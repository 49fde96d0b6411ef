WITH nodes AS (
    SELECT *,
        list_sum(class_weights) AS total,
        total * (1 - list_sum(list_transform(class_weights, lambda weight: (weight / total) ^ 2))) AS impurity
    FROM forest_nodes
),
gains AS (
    SELECT parent.tree, parent.feature_index, parent.impurity - low.impurity - high.impurity AS gain
    FROM nodes AS parent
    JOIN nodes AS low ON low.tree = parent.tree AND low.node = parent.left_node
    JOIN nodes AS high ON high.tree = parent.tree AND high.node = parent.right_node
),
gaining AS (SELECT tree, sum(gain) AS tree_gain FROM gains GROUP BY tree HAVING sum(gain) > 0)
SELECT feature_index, name, question,
    count(gain) AS n_splits,
    coalesce(sum(gain / tree_gain) / (SELECT count(*) FROM gaining), 0) AS importance
FROM $feature_catalog LEFT JOIN gains USING (feature_index) LEFT JOIN gaining USING (tree)
GROUP BY feature_index, name, question
