WITH model AS $bayes_fit,
margins AS (
    SELECT own.label, question, token, min(own.log_likelihood - other.log_likelihood) AS margin
    FROM model AS own JOIN model AS other USING (question, token)
    WHERE own.label <> other.label
    GROUP BY ALL
)
SELECT label,
    (row_number() OVER (PARTITION BY label ORDER BY round(margin, 9) DESC, question, token))::INTEGER AS place,
    question, token, margin
FROM margins
QUALIFY place <= 10
