WITH listed AS (
    SELECT *,
        ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'ingredient' ORDER BY pos) AS ingredients,
        ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'movie' ORDER BY pos) AS movies,
        ARRAY(SELECT keyword FROM keyword_lists WHERE dictionary = 'drink' ORDER BY pos) AS drinks,
        lower(q5) AS movie,
        lower(q6) AS drink
    FROM responses
)
SELECT row_id,
    list_transform(ingredients, lambda keyword: if(contains(q2, keyword), 1, 0)) AS ingredient_flags,
    list_transform(movies, lambda keyword: if(contains(movie, keyword), 1, 0)) AS movie_flags,
    list_transform(drinks, lambda keyword: if(contains(drink, keyword), 1, 0)) AS drink_flags
FROM listed
