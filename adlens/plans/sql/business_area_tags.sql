-- business area tags summed per primary user key.
WITH idf AS (SELECT * FROM (SELECT CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IM: ' || imei WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MC: ' || mac WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'OD: ' || openudid WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'AD: ' || androidid WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ID: ' || idfa WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMM: ' || imeimd5 WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCM: ' || macmd5 WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODM: ' || openudidmd5 WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADM: ' || androididmd5 WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDM: ' || idfamd5 WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IMS: ' || imeisha1 WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'MCS: ' || macsha1 WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ODS: ' || openudidsha1 WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'ADS: ' || androididsha1 WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false) THEN 'IDS: ' || idfasha1 END AS user_key, * FROM bid_events) e WHERE user_key IS NOT NULL),
t AS (
  SELECT user_key, unnest(list_append(list_filter(string_split(c.areas, ','), lambda x: coalesce(regexp_matches(x, '[^\t\n\x0B\f\r\x{85}\p{Z}]'), false)), c.areas)) AS tag FROM (SELECT user_key, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 0) & 31) + 1 AS INTEGER), 1) AS gh FROM idf WHERE (coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 73 AND 135 AND coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 3 AND 54)) g JOIN area_cache c ON c.geohash = g.gh WHERE c.areas <> '')
SELECT user_key, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY 1, 2
