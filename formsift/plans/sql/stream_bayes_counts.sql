WITH occurrences AS (SELECT * FROM $tokens UNION ALL SELECT * FROM $submitted_tokens),
sizes AS (
    SELECT label, count(*) AS label_forms
    FROM (SELECT label FROM responses UNION ALL SELECT label FROM $submitted_forms)
    GROUP BY label
)
SELECT label, question, token,
    count(*) AS n_occurrences,
    (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS label_tokens,
    label_forms
FROM occurrences JOIN sizes USING (label)
GROUP BY label, question, token, label_forms
