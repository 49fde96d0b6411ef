WITH blocks(block, question, names) AS (
    VALUES (1, 'q2', ['Q2avg', 'Q2range']),
        (2, 'q4', ['Q4avg', 'Q4range']),
        (3, 'q2', ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'ingredient' ORDER BY pos)),
        (4, 'q2', ['min_ingredient', 'max_ingredient']),
        (5, 'q3',
            ['Week day lunch', 'Week day dinner', 'Weekend lunch', 'Weekend dinner', 'At a party', 'Late night snack']),
        (6, 'q5', ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'movie' ORDER BY pos)),
        (7, 'q6', ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'drink' ORDER BY pos)),
        (8, 'q7', ['Parents', 'Siblings', 'Strangers', 'Teachers', 'Friends']),
        (9, 'q8', ['Q8number'])
)
SELECT row_number() OVER (ORDER BY block, place) - 1 AS feature_index, name, question
FROM (SELECT block, question, generate_subscripts(names, 1) AS place, unnest(names) AS name FROM blocks)
