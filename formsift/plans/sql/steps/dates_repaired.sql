-- The rows of "texts", with a day and month in "text" turned back into a range.
WITH sides AS (
    SELECT *,
        len(string_split(text, '-')) = 2 AS two_sides,
        regexp_extract(split_part(text, '-', 1), '\A[\t-\r\x85\pZ]*0*([0-9]+)[\t-\r\x85\pZ]*\z', 1) AS day,
        coalesce(
            list_position(
                ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
                split_part(text, '-', 2)
            )::VARCHAR,
            regexp_extract(split_part(text, '-', 2), '\A[\t-\r\x85\pZ]*0*([0-9]+)[\t-\r\x85\pZ]*\z', 1)
        ) AS month
    FROM texts
)
SELECT * EXCLUDE (two_sides, day, month)
    REPLACE (if(two_sides AND day <> '' AND month <> '', month || '-' || day, text) AS text)
FROM sides
