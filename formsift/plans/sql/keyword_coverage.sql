WITH texts AS (
    SELECT row_id, unnest(['ingredient', 'movie', 'drink']) AS dictionary, unnest([q2, lower(q5), lower(q6)]) AS text
    FROM responses
),
hits AS (
    SELECT dictionary, pos, count(*) OVER (PARTITION BY row_id, dictionary) AS n_found
    FROM texts JOIN keyword_lists USING (dictionary)
    WHERE contains(text, keyword)
)
SELECT dictionary, pos, keyword,
    count(n_found) AS n_hits,
    count(*) FILTER (n_found = 1) AS n_sole_hits,
    row_number() OVER (PARTITION BY dictionary, keyword ORDER BY pos) > 1 AS is_repeat
FROM keyword_lists LEFT JOIN hits USING (dictionary, pos)
GROUP BY dictionary, pos, keyword
