SELECT if(question = 'q5', 'movie', 'drink') AS dictionary,
    (row_number() OVER (PARTITION BY question ORDER BY n_rows DESC, answer))::INTEGER AS place,
    answer, n_rows
FROM $answer_value_counts
WHERE question IN ('q5', 'q6')
    AND NOT regexp_full_match(answer, '[\t-\r\x85\pZ]*')
    AND NOT EXISTS (
        SELECT * FROM keyword_lists AS listed
        WHERE listed.dictionary = if(question = 'q5', 'movie', 'drink') AND contains(answer, keyword)
    )
QUALIFY place <= 50
