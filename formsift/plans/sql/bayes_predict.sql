WITH model AS $bayes_fit,
terms AS (
    SELECT row_id, unnest(ARRAY(SELECT DISTINCT {'label': label, 'term': log_prior} FROM model), recursive := true)
    FROM $submitted_forms
    UNION ALL
    SELECT row_id, model.label, log_likelihood FROM $submitted_tokens JOIN model USING (question, token)
),
tied AS (
    SELECT row_id, label, sum(term) AS log_score
    FROM terms
    GROUP BY row_id, label
    QUALIFY max(sum(term)) OVER (PARTITION BY row_id) - sum(term) <= 1e-9
)
SELECT row_id AS submission_id, min(label) AS predicted, arg_min(log_score, label) AS log_score
FROM tied
GROUP BY row_id
