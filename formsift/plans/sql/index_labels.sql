WITH ordered AS (
    SELECT row_id, label,
        (SELECT list(label ORDER BY first_row)
         FROM (SELECT label, min(row_id) AS first_row FROM responses WHERE label IS NOT NULL GROUP BY label)) AS labels
    FROM responses
)
SELECT row_id, label,
    (list_position(labels, label) - 1)::INTEGER AS label_index,
    if(label IS NULL, NULL, list_transform(labels, lambda other: (other = label)::DOUBLE)) AS one_hot
FROM ordered
