WITH lists AS (
    SELECT row_id,
        regexp_extract_all(coalesce(text, '0'), '[0-9]+(\.[0-9]+)?')::DOUBLE[] AS digits,
        CASE WHEN len(digits) > 0 THEN digits
             WHEN contains(text, 'couple') THEN [2]
             WHEN contains(text, 'few') THEN [3]
             WHEN contains(text, 'several') THEN [4]
             ELSE [] END AS numbers
    FROM $quantity_texts
    WHERE question = 'q4'
)
SELECT row_id, numbers, typical AS q4_avg, spread AS q4_range, if(len(digits) > 0, typical, -1) AS q4_plain_avg
FROM $typical_and_range
