-- The ten apps whose users overlap most with each app's.
WITH u AS (SELECT user_key, substr(tag, 4) AS app FROM (WITH idf AS (SELECT * FROM (SELECT CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END AS user_key, * FROM bid_events) e WHERE user_key IS NOT NULL),
appd AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t
  WHERE len(f) >= 5 GROUP BY f[5]),
t AS (
  SELECT user_key, 'APP' || app_name AS tag FROM (SELECT idf.user_key, CASE WHEN appd.appid IS NOT NULL THEN appd.app_name ELSE coalesce(idf.appname, '') END AS app_name FROM idf LEFT JOIN appd appd ON idf.appid = appd.appid) a WHERE coalesce(app_name, '') <> '')
SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2) q),
n AS (SELECT app, count(*) AS n FROM u GROUP BY 1),
s AS (SELECT a.app AS a, b.app AS b, count(*) AS shared FROM u a JOIN u b ON a.user_key = b.user_key AND a.app <> b.app GROUP BY 1, 2),
o AS (SELECT a, b, shared, shared / (x.n + y.n - shared) AS overlap FROM s JOIN n x ON a = x.app JOIN n y ON b = y.app)
SELECT a AS app_name, CAST(row_number() OVER (PARTITION BY a ORDER BY overlap DESC, b) AS INT) AS rank, b AS related_app, shared AS shared_users, overlap
FROM o QUALIFY rank <= 10
