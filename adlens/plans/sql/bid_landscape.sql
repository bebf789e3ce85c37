-- Product-limit estimate of the chance to win, per ad slot type and price level.
WITH b AS (SELECT adspacetype, iswin = 1 AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS p FROM bid_events WHERE isbid = 1),
l AS (SELECT adspacetype, CAST(floor(p / 100) * 100 AS BIGINT) AS price, count(*) FILTER (won) AS wins, count(*) AS n
      FROM b WHERE p >= 0 AND p < 'inf'::DOUBLE GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY adspacetype ORDER BY price DESC) AS at_risk FROM l)
SELECT adspacetype, price, wins, CAST(at_risk AS BIGINT) AS at_risk,
  1 - product(1 - wins / at_risk) OVER (PARTITION BY adspacetype ORDER BY price) AS win_probability
FROM r WHERE wins > 0
