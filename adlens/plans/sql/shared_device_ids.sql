-- Raw device IDs that stand beside two or more IDs of one other kind.
WITH e AS (SELECT row_number() OVER () AS r, * FROM bid_events),
i AS (SELECT r, 'IM' AS kind, 'IM: ' || imei AS id FROM e WHERE coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT r, 'MC' AS kind, 'MC: ' || mac AS id FROM e WHERE coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT r, 'OD' AS kind, 'OD: ' || openudid AS id FROM e WHERE coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT r, 'AD' AS kind, 'AD: ' || androidid AS id FROM e WHERE coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT r, 'ID' AS kind, 'ID: ' || idfa AS id FROM e WHERE coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  ),
m AS (SELECT a.id, b.kind, count(DISTINCT b.id) AS n FROM i a JOIN i b ON a.r = b.r AND a.kind <> b.kind GROUP BY 1, 2)
SELECT m.id, max(n) AS devices, any_value(events) AS events FROM m JOIN (SELECT id, count(*) AS events FROM i GROUP BY 1) c USING (id)
GROUP BY 1 HAVING max(n) >= 2
