SELECT row_id,
    CASE q8 WHEN 'A little (mild)' THEN 1
            WHEN 'A moderate amount (medium)' THEN 2
            WHEN 'A lot (hot)' THEN 3
            WHEN 'I will have some of this food item with my hot sauce' THEN 4
            ELSE 0 END AS q8_level
FROM responses
