WITH sums AS (
    SELECT label, feature_index, count(value) AS n_values, sum(value) AS total
    FROM $feature_values
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT own.label, own.feature_index, own.n_values,
    own.total / own.n_values AS mean_in_label,
    sum(other.total) / sum(other.n_values) AS mean_in_others
FROM sums AS own
LEFT JOIN sums AS other ON own.feature_index = other.feature_index AND own.label <> other.label
GROUP BY own.label, own.feature_index, own.n_values, own.total
