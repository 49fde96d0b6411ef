SELECT submission_id, sent.row_id, label, features
FROM (SELECT DISTINCT submission_id, row_id FROM submissions) AS sent
JOIN $submission_features AS vectors ON vectors.row_id = submission_id
