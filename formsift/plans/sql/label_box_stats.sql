WITH parsed AS (
    SELECT label, q2_avg, q4_avg
    FROM responses JOIN $parse_ingredient_counts USING (row_id) JOIN $parse_prices USING (row_id)
    WHERE label IS NOT NULL
),
measured AS (SELECT * FROM parsed UNPIVOT (value FOR measure IN (q2_avg, q4_avg))),
boxes AS (
    SELECT label, measure, quantile_cont(value, [0.25, 0.5, 0.75]) AS q FROM measured GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM measured JOIN boxes USING (label, measure)
)
SELECT label, measure, count(*) AS n_values,
    q[1] AS lower_quartile, q[2] AS median, q[3] AS upper_quartile,
    least(min(value) FILTER (inside), q[1]) AS low_whisker,
    greatest(max(value) FILTER (inside), q[3]) AS high_whisker,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY label, measure, q
