WITH outcomes AS (
    SELECT label, question,
        CASE WHEN text IS NULL THEN 'missing'
             WHEN regexp_matches(text, '[0-9]') THEN 'digits'
             WHEN question = 'q2' THEN if(text LIKE '%,%,%', 'commas', 'words')
             ELSE if(regexp_matches(text, 'couple|few|several'), 'vague', 'no_number') END AS outcome
    FROM $quantity_texts
    WHERE label IS NOT NULL
)
SELECT label, question, outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY label, question) AS share
FROM outcomes
GROUP BY label, question, outcome
