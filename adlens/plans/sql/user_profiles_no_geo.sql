-- Six tag families, app names from the published app name table.
WITH idf AS (SELECT * FROM (SELECT CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END AS user_key, * FROM bid_events) e WHERE user_key IS NOT NULL),
devd AS (
  SELECT f[1] AS key, arg_max(f[2], line_no) AS tag
  FROM (SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM device_dict_lines) t
  WHERE len(f) >= 2 GROUP BY f[1]),
stop AS (SELECT DISTINCT line AS word FROM stopword_lines),
t AS (
  SELECT user_key, printf('LC%02d', adspacetype) AS tag FROM idf WHERE adspacetype > 0
  UNION ALL SELECT user_key, 'LN' || adspacetypename AS tag FROM idf WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, 'APP' || app_name AS tag FROM (SELECT idf.user_key, CASE WHEN appd.appid IS NOT NULL THEN appd.app_name ELSE coalesce(idf.appname, '') END AS app_name FROM idf LEFT JOIN app_names appd ON idf.appid = appd.appid) a WHERE coalesce(app_name, '') <> ''
  UNION ALL SELECT user_key, 'CN' || channelid AS tag FROM idf WHERE coalesce(regexp_matches(channelid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = '4')) AS tag FROM idf LEFT JOIN devd d ON CAST(idf.client AS VARCHAR) = d.key
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = 'NETWORKOTHER')) AS tag FROM idf LEFT JOIN devd d ON idf.networkmannername = d.key
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = 'OPERATOROTHER')) AS tag FROM idf LEFT JOIN devd d ON idf.ispname = d.key
  UNION ALL SELECT user_key, 'K' || w AS tag FROM (SELECT user_key, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM idf) k WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
  UNION ALL SELECT user_key, 'ZP' || provincename AS tag FROM idf WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, 'ZC' || cityname AS tag FROM idf WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false))
SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
