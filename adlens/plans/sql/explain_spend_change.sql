-- Values that explain how ad spend changed from 2026-12-06 to 2026-12-07.
WITH c AS (SELECT *, CASE WHEN substr(requestdate, 1, 10) = '2026-12-06' THEN winprice ELSE 0 END / 1000 AS b,
    CASE WHEN substr(requestdate, 1, 10) = '2026-12-07' THEN winprice ELSE 0 END / 1000 AS d
  FROM bid_events WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0),
t AS (SELECT sum(b) AS tb, sum(d) AS td FROM c),
v AS (SELECT 'provincename' AS dimension, coalesce(CAST(provincename AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'ispname' AS dimension, coalesce(CAST(ispname AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'networkmannername' AS dimension, coalesce(CAST(networkmannername AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'client' AS dimension, coalesce(CAST(client AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'devicetype' AS dimension, coalesce(CAST(devicetype AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'adspacetype' AS dimension, coalesce(CAST(adspacetype AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'advertisersid' AS dimension, coalesce(CAST(advertisersid AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'adplatformproviderid' AS dimension, coalesce(CAST(adplatformproviderid AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'appid' AS dimension, coalesce(CAST(appid AS VARCHAR), '') AS value, b, d FROM c
  UNION ALL SELECT 'channelid' AS dimension, coalesce(CAST(channelid AS VARCHAR), '') AS value, b, d FROM c),
s AS (SELECT dimension, value, sum(b) AS b, sum(d) AS d FROM v GROUP BY 1, 2),
p AS (SELECT *, (d - b) / (td - tb) AS share, b / tb AS p, d / td AS q FROM s, t WHERE tb > 0 AND td > 0 AND abs(td - tb) > 1e-9 * tb),
r AS (SELECT *, (CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2 AS surprise FROM p WHERE share > 0.1),
a AS (SELECT *, sum(share) OVER (PARTITION BY dimension ORDER BY surprise DESC, value) AS upto FROM r)
SELECT dimension, value, b AS spend_before, d AS spend_day, share, surprise FROM a
WHERE upto - share <= 0.67 AND dimension IN (SELECT dimension FROM a WHERE upto > 0.67)
