SELECT row_id, token_index, count(*) AS n_occurrences
FROM $tokens JOIN $question_vocabulary USING (question, token)
GROUP BY row_id, token_index
