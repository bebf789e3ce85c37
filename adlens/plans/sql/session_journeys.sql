-- One row per ad session: when its ad was asked for, shown and clicked, and what it cost.
WITH e AS (SELECT DISTINCT * FROM bid_events),
s AS (SELECT sessionid,
  min(requestdate) FILTER (requestmode = 1 AND processnode IN (1, 2, 3)) AS requested_at,
  min(requestdate) FILTER (requestmode = 2 AND iseffective = 1) AS shown_at,
  min(requestdate) FILTER (requestmode = 3 AND iseffective = 1) AS clicked_at,
  coalesce(sum(winprice) FILTER (iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0), 0) / 1000 AS ad_cost
  FROM e GROUP BY 1)
SELECT sessionid, requested_at, shown_at, clicked_at,
  date_diff('second', try_strptime(shown_at, '%Y-%m-%d %H:%M:%S'), try_strptime(clicked_at, '%Y-%m-%d %H:%M:%S')) AS seconds_to_click, ad_cost
FROM s
