SELECT row_id,
    coalesce(parsed, median(parsed) OVER ()) AS q1_number,
    coalesce(counts.q2_avg, median(counts.q2_avg) OVER ()) AS q2_avg,
    coalesce(counts.q2_range, median(counts.q2_range) OVER ()) AS q2_range,
    (3 - list_count([parsed, counts.q2_avg, counts.q2_range]))::INTEGER AS n_missing
FROM $coerce_numeric_answers JOIN $parse_ingredient_counts AS counts USING (row_id)
WHERE question = 'q1'
