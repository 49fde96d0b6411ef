-- The count and price answers as the parsers see them.
WITH texts AS (
    WITH texts AS (SELECT row_id, label, question, answer AS text FROM $answers WHERE question IN ('q2', 'q4'))
    SELECT * FROM $dates_repaired
)
SELECT * FROM $spelled_in_digits
