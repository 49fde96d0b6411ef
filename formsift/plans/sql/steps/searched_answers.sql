SELECT row_id, label, 'ingredient' AS dictionary, q2 AS text FROM responses
UNION ALL SELECT row_id, label, 'movie', lower(q5) FROM responses
UNION ALL SELECT row_id, label, 'drink', lower(q6) FROM responses
