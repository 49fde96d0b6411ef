-- One row per occurrence of a token in the responses.
SELECT row_id, label, question, unnest(tokens) AS token FROM $tokenize_answers JOIN responses USING (row_id)
