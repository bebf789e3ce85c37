-- One tag profile per merged identity, member IDs as zero-weight tags.
WITH RECURSIVE idf AS (SELECT * FROM (SELECT CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END AS user_key, * FROM bid_events) e WHERE user_key IS NOT NULL),
appd AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS app_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines) t
  WHERE len(f) >= 5 GROUP BY f[5]),
devd AS (
  SELECT f[1] AS key, arg_max(f[2], line_no) AS tag
  FROM (SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM device_dict_lines) t
  WHERE len(f) >= 2 GROUP BY f[1]),
stop AS (SELECT DISTINCT line AS word FROM stopword_lines),
t AS (
  SELECT user_key, printf('LC%02d', adspacetype) AS tag FROM idf WHERE adspacetype > 0
  UNION ALL SELECT user_key, 'LN' || adspacetypename AS tag FROM idf WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, 'APP' || app_name AS tag FROM (SELECT idf.user_key, CASE WHEN appd.appid IS NOT NULL THEN appd.app_name ELSE coalesce(idf.appname, '') END AS app_name FROM idf LEFT JOIN appd appd ON idf.appid = appd.appid) a WHERE coalesce(app_name, '') <> ''
  UNION ALL SELECT user_key, 'CN' || channelid AS tag FROM idf WHERE coalesce(regexp_matches(channelid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = '4')) AS tag FROM idf LEFT JOIN devd d ON CAST(idf.client AS VARCHAR) = d.key
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = 'NETWORKOTHER')) AS tag FROM idf LEFT JOIN devd d ON idf.networkmannername = d.key
  UNION ALL SELECT user_key, coalesce(d.tag, (SELECT tag FROM devd WHERE key = 'OPERATOROTHER')) AS tag FROM idf LEFT JOIN devd d ON idf.ispname = d.key
  UNION ALL SELECT user_key, 'K' || w AS tag FROM (SELECT user_key, unnest(string_split(coalesce(keywords, ''), '|')) AS w FROM idf) k WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
  UNION ALL SELECT user_key, 'ZP' || provincename AS tag FROM idf WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, 'ZC' || cityname AS tag FROM idf WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)
  UNION ALL SELECT user_key, unnest(list_append(list_filter(string_split(c.areas, ','), lambda x: coalesce(regexp_matches(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)), c.areas)) AS tag FROM (SELECT user_key, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 0) & 31) + 1 AS INTEGER), 1) AS gh FROM idf WHERE (coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 73 AND 135 AND coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 3 AND 54)) g JOIN area_cache c ON c.geohash = g.gh WHERE c.areas <> ''),
e AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM (SELECT sessionid, ids FROM (SELECT sessionid, list_filter([CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END], lambda x: x IS NOT NULL) AS ids FROM bid_events) e WHERE len(ids) > 0) x),
u AS (SELECT src AS x, dst AS y FROM e UNION SELECT dst, src FROM e),
r(x, y) AS (SELECT x, y FROM u UNION SELECT r.x, u.y FROM r JOIN u ON r.y = u.x),
lab AS (SELECT x AS id, min(y) AS component FROM r GROUP BY x),
rows AS (SELECT user_key, tag, 1 AS weight FROM t UNION ALL SELECT src, dst, 0 FROM e)
SELECT lab.component AS user_key, rows.tag, CAST(sum(rows.weight) AS BIGINT) AS weight FROM rows JOIN lab ON rows.user_key = lab.id GROUP BY 1, 2
