WITH scored AS (
    WITH responses AS $submitted_forms
    SELECT row_id AS submission_id, predicted FROM $forest_score
)
SELECT coalesce(submitted_at, received_at)::DATE AS sent_date, predicted,
    count(*) AS n_forms,
    count(label) AS n_labelled,
    count(*) FILTER (label = predicted) AS n_correct,
    n_correct / nullif(n_labelled, 0) AS share_correct
FROM (SELECT DISTINCT * FROM submissions) JOIN scored USING (submission_id)
GROUP BY 1, 2
