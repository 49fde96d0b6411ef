WITH entries AS $feature_values,
medians AS (SELECT feature_index, coalesce(median(value), 0) AS fill_value FROM entries GROUP BY ALL),
filled AS (SELECT *, coalesce(value, fill_value) AS number FROM entries JOIN medians USING (feature_index))
SELECT feature_index, count(*) - count(value) AS n_null, fill_value,
    avg(number) AS mean,
    if(min(number) = max(number), 0, stddev_pop(number)) AS std,
    if(std = 0, 1, std) AS divisor
FROM filled
GROUP BY feature_index, fill_value
