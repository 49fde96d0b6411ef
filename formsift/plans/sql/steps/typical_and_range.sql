-- The rows of "lists", with the typical value and the range of their "numbers".
SELECT *,
    list_reverse_sort(numbers) AS top,
    CASE len(numbers) WHEN 0 THEN -1 WHEN 1 THEN top[1] ELSE (top[1] + top[2]) / 2 END AS typical,
    CASE WHEN len(numbers) < 2 THEN 0
         WHEN len(numbers) = 2 AND numbers[1] > numbers[2] THEN numbers[1]
         ELSE top[1] - top[2] END AS spread
FROM lists
