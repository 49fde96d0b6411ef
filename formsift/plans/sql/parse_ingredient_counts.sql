WITH lists AS (
    SELECT row_id,
        regexp_extract_all(text, '[0-9]+')::DOUBLE[] AS digits,
        CASE WHEN text IS NULL THEN NULL
             WHEN len(digits) > 0 THEN if(contains(text, 'total'), [list_max(digits)], digits)
             WHEN len(string_split(text, ',')) > 2 THEN [len(string_split(text, ','))]
             ELSE [len(regexp_extract_all(text, '[^\t-\r\x85\pZ]+'))] END AS numbers
    FROM $quantity_texts
    WHERE question = 'q2'
)
SELECT row_id, numbers, typical AS q2_avg, spread AS q2_range FROM $typical_and_range
