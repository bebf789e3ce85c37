-- Looser-rule funnel measures per province and city.
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1) AS BIGINT) AS request_num_total,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2) AS BIGINT) AS request_num_valid,
  CAST(count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS request_num_ad,
  CAST(count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1) AS BIGINT) AS ad_num_show,
  CAST(count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1) AS BIGINT) AS ad_num_click,
  CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1) AS BIGINT) AS bid_num_participate,
  CAST(count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0) AS BIGINT) AS bid_num_success,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 THEN coalesce(winprice, 0) END), 0) / 1000.0 AS ad_cost,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1 THEN coalesce(adpayment, 0) END), 0) / 1000.0 AS ad_payment
FROM bid_events GROUP BY 1, 2
