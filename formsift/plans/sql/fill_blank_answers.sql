SELECT row_id,
    regexp_replace(ifnull(COLUMNS('^q[1-8]'), ''), '\A[\t-\r\x85\pZ]*\z', 'fallback_text') AS '\0'
FROM responses
