WITH occurrences AS $tokens,
priors AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
    FROM responses
    WHERE label IS NOT NULL
    GROUP BY label
),
cells AS (
    SELECT unnest(ARRAY(SELECT label FROM priors)) AS label, *
    FROM (SELECT DISTINCT question, token FROM occurrences)
)
SELECT label, question, token,
    count(row_id) AS n_occurrences,
    ln((count(row_id) + 1) / sum(count(row_id) + 1) OVER (PARTITION BY label)) AS log_likelihood,
    log_prior
FROM cells JOIN priors USING (label) LEFT JOIN occurrences USING (label, question, token)
GROUP BY label, question, token, log_prior
