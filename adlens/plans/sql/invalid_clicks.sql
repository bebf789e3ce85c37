-- Each ad click with its verdict: a copy, a click without impression, one of a burst, or valid.
WITH e AS (SELECT row_number() OVER () AS r, imei, mac, openudid, androidid, idfa FROM bid_events),
g AS (SELECT *, count(*) AS n FROM bid_events WHERE requestmode = 3 AND iseffective = 1 GROUP BY ALL),
k AS (SELECT -row_number() OVER () AS r, * FROM g),
i AS (SELECT r, place, kind || ': ' || raw AS id FROM (
    SELECT r, unnest(range(5)) AS place, unnest(['IM', 'MC', 'OD', 'AD', 'ID']) AS kind, unnest([imei, mac, openudid, androidid, idfa]) AS raw
    FROM (FROM e UNION ALL SELECT r, imei, mac, openudid, androidid, idfa FROM k))
  WHERE coalesce(regexp_matches(raw, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)),
shared AS (SELECT a.id FROM i a JOIN i b ON a.r = b.r AND a.place <> b.place GROUP BY a.id, b.place HAVING count(DISTINCT b.id) > 1),
d AS (SELECT r, arg_min(id, place) AS click_id FROM i WHERE r < 0 AND id NOT IN (FROM shared) GROUP BY r),
c AS (SELECT sessionid, requestdate, advertisersid, n, click_id AS owner, CASE WHEN regexp_matches(requestdate, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$')
    THEN epoch(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) END AS second FROM k LEFT JOIN d USING (r)),
s AS (SELECT a.owner, a.second FROM (SELECT DISTINCT owner, second FROM c) a JOIN c b ON a.owner = b.owner AND b.second BETWEEN a.second AND a.second + 86400
  GROUP BY ALL HAVING count(*) > 3),
v AS (SELECT *, CASE WHEN NOT EXISTS (FROM bid_events b WHERE b.sessionid IS NOT DISTINCT FROM c.sessionid AND requestmode = 2 AND iseffective = 1) THEN 'no impression'
    WHEN EXISTS (FROM s WHERE s.owner = c.owner AND c.second BETWEEN s.second AND s.second + 86400) THEN 'burst' ELSE 'valid' END AS verdict FROM c)
SELECT sessionid, requestdate, advertisersid, verdict FROM v
UNION ALL SELECT sessionid, requestdate, advertisersid, 'copy' FROM (SELECT *, unnest(range(n - 1)) FROM v)
