-- The ten resolved app names with the highest ad cost.
WITH d AS (
  SELECT appid, arg_max(app_name, line_no) AS app_name FROM (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t,
    LATERAL (SELECT f[5] AS appid, f[2] AS app_name) x
  WHERE len(f) >= 5 GROUP BY appid),
e AS (
  SELECT b.*, CASE WHEN d.appid IS NOT NULL THEN d.app_name ELSE coalesce(b.appname, '') END AS app_name
  FROM bid_events b LEFT JOIN d ON b.appid = d.appid)
, s AS (SELECT app_name, coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN coalesce(winprice, 0) END), 0) / 1000.0 AS ad_cost FROM e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY ad_cost DESC, app_name) AS INTEGER) AS rank, app_name, ad_cost
FROM s ORDER BY ad_cost DESC, app_name LIMIT 10
