-- App dictionary entries, the latest line winning.
WITH appd AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t
  WHERE len(f) >= 5 GROUP BY f[5])
SELECT appid, app_name FROM appd
