-- Occurrences and holding events of each usable keyword.
WITH stop AS (SELECT DISTINCT line AS word FROM stopword_lines),
e AS (SELECT row_number() OVER () AS rid, keywords FROM bid_events),
k AS (SELECT rid, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM e)
SELECT w AS keyword, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS events FROM k WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop) GROUP BY 1
