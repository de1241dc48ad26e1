-- The search words of each film.
WITH worded AS (
    SELECT film_id,
           list_concat(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+'),
                       regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words
    FROM films
)
SELECT film_id,
       list_sort(list_distinct([
           word FOR word IN words
           IF word NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'of', 'on', 'the', 'to',
                           'with')
       ])) AS tokens,
       len(tokens) AS token_count
FROM worded
