-- ad slot tags summed per primary user key.
WITH idf AS (SELECT * FROM (SELECT CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END AS user_key, * FROM bid_events) e WHERE user_key IS NOT NULL),
t AS (
  SELECT user_key, printf('LC%02d', adspacetype) AS tag FROM idf WHERE adspacetype > 0
  UNION ALL SELECT user_key, 'LN' || adspacetypename AS tag FROM idf WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false))
SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
