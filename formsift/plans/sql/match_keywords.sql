SELECT row_id, dictionary, pos, keyword
FROM $searched_answers JOIN keyword_lists USING (dictionary)
WHERE contains(text, keyword)
