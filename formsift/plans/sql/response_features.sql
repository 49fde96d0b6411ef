SELECT row_id, label,
    list_concat(
        [q2_avg, q2_range, q4_avg, q4_range], ingredient_flags, [min_ingredient, max_ingredient], setting_flags,
        movie_flags, drink_flags, people_flags, [q8_level]
    ) AS features
FROM responses
JOIN $parse_ingredient_counts USING (row_id)
JOIN $parse_prices USING (row_id)
JOIN $keyword_flags USING (row_id)
JOIN $bound_flags USING (row_id)
JOIN $checkbox_flags USING (row_id)
JOIN $hot_sauce_levels USING (row_id)
