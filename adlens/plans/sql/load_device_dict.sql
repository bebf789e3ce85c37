-- Device dictionary entries, the latest line winning.
WITH devd AS (
  SELECT f[1] AS key, arg_max(f[2], line_no) AS tag
  FROM (SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM device_dict_lines) t
  WHERE len(f) >= 2 GROUP BY f[1])
SELECT key, tag FROM devd
