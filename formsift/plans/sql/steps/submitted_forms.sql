-- The distinct submissions in the shape of the responses, with the submission's id as row_id.
SELECT DISTINCT submission_id AS row_id, id, q1, q2, q3, q4, q5, q6, q7, q8, label FROM submissions
