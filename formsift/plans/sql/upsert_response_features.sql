WITH winners AS (
    SELECT DISTINCT ON (row_id) row_id, submission_id
    FROM submissions
    ORDER BY row_id, submitted_at DESC NULLS LAST, submission_id DESC
)
SELECT row_id, submission_id, label, features FROM $stream_features JOIN winners USING (row_id, submission_id)
UNION ALL
SELECT row_id, NULL, label, features FROM $response_features WHERE row_id NOT IN (SELECT row_id FROM winners)
