-- Main-rule funnel measures for the three allow-listed apps.
WITH d AS (
  SELECT appid, arg_max(app_name, line_no) AS app_name FROM (
    SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t,
    LATERAL (SELECT f[5] AS appid, f[2] AS app_name) x
  WHERE len(f) >= 5 GROUP BY appid),
e AS (
  SELECT b.*, CASE WHEN d.appid IS NOT NULL THEN d.app_name ELSE coalesce(b.appname, '') END AS app_name
  FROM bid_events b LEFT JOIN d ON b.appid = d.appid)
SELECT app_name,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3)) AS BIGINT) AS request_num_total,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3)) AS BIGINT) AS request_num_valid,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS request_num_ad,
  CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS ad_num_show,
  CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS BIGINT) AS ad_num_click,
  CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1) AS BIGINT) AS bid_num_participate,
  CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bid_num_success,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN coalesce(winprice, 0) END), 0) / 1000.0 AS ad_cost,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN coalesce(adpayment, 0) END), 0) / 1000.0 AS ad_payment
FROM e WHERE app_name IN ('爱奇艺', '腾讯新闻', 'PPTV') GROUP BY 1
