WITH inputs AS (SELECT submission_id AS row_id, features FROM $standardize_submissions)
SELECT row_id AS submission_id, probabilities, predicted FROM $network_outputs
