WITH responses AS $submitted_forms
SELECT row_id AS submission_id, movie, label FROM $drop_rare_movie_answers
