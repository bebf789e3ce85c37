-- Main-rule funnel measures per event.
SELECT sessionid,
  CAST(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3) THEN 1 ELSE 0 END AS BIGINT) AS request_num_total,
  CAST(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3) THEN 1 ELSE 0 END AS BIGINT) AS request_num_valid,
  CAST(CASE WHEN coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3 THEN 1 ELSE 0 END AS BIGINT) AS request_num_ad,
  CAST(CASE WHEN coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END AS BIGINT) AS ad_num_show,
  CAST(CASE WHEN coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 THEN 1 ELSE 0 END AS BIGINT) AS ad_num_click,
  CAST(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 THEN 1 ELSE 0 END AS BIGINT) AS bid_num_participate,
  CAST(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN 1 ELSE 0 END AS BIGINT) AS bid_num_success,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN coalesce(winprice, 0) / 1000.0 ELSE 0.0 END AS ad_cost,
  CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 AND coalesce(iswin, 0) = 1 AND coalesce(adorderid, 0) <> 0 THEN coalesce(adpayment, 0) / 1000.0 ELSE 0.0 END AS ad_payment
FROM bid_events
