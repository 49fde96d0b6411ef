SELECT * FROM $forest_vectors
WHERE label IS NOT NULL AND row_id IN (SELECT row_id FROM $drop_rare_movie_answers)
