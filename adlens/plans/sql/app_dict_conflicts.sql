-- Appids listed on several dictionary lines, with the winning name.
SELECT f[5] AS appid, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT f[2]) AS BIGINT) AS names, arg_max(f[2], line_no) AS current_name
FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t WHERE len(f) >= 5 GROUP BY f[5] HAVING count(*) >= 2
