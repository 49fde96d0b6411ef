WITH answers AS $searched_answers, candidates AS (
    SELECT dictionary, keyword, bool_or(is_listed) AS is_listed
    FROM (
        SELECT dictionary, keyword, true AS is_listed FROM keyword_lists
        WHERE dictionary IN ('ingredient', 'movie', 'drink')
        UNION ALL
        SELECT dictionary, text, false FROM answers WHERE NOT regexp_full_match(text, '[\t-\r\x85\pZ]*')
    )
    GROUP BY ALL
), hits AS (
    SELECT dictionary, keyword, label, bool_or(is_listed) OVER (PARTITION BY dictionary, row_id) AS is_covered
    FROM answers JOIN candidates USING (dictionary)
    WHERE contains(text, keyword)
), by_label AS (
    SELECT dictionary, keyword, label, count(*) AS n, count(*) FILTER (NOT is_covered) AS n_new FROM hits GROUP BY ALL
)
SELECT dictionary, keyword, is_listed,
    ifnull(sum(n), 0)::BIGINT AS n_hits,
    ifnull(sum(n_new), 0)::BIGINT AS n_new_hits,
    first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL) AS top_label,
    ifnull(max(n) FILTER (label IS NOT NULL), 0) AS n_top_label
FROM candidates LEFT JOIN by_label USING (dictionary, keyword)
GROUP BY ALL
