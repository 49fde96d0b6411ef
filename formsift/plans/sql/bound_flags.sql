SELECT row_id,
    coalesce(regexp_matches(q2, '\+|at least|or more|minimum|more than'), false)::INTEGER AS min_ingredient,
    coalesce(regexp_matches(q2, 'at most|or less|or fewer|fewer than|less than|maximum'), false)::INTEGER
        AS max_ingredient
FROM responses
