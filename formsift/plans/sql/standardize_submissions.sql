WITH vectors AS $submission_features
SELECT row_id AS submission_id, features FROM $scaled_vectors
