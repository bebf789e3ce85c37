-- Business-area names of each usable response, keyed by the cell of its point.
WITH g AS (
  SELECT response_id, long, lat, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
  FROM geo_responses),
p AS (
  SELECT response_id, long, lat, fetched_at,
    TRY_CAST(json_extract_string(j, '$.status') AS INTEGER) AS status,
    coalesce(json_type(j, '$.regeocode') = 'OBJECT' AND len(json_keys(json_extract(j, '$.regeocode'))) > 0, false) AS has_regeocode,
    coalesce(json_type(j, '$.regeocode') = 'OBJECT' AND json_type(j, '$.regeocode.pois') = 'ARRAY', false) AS has_pois_array,
    coalesce(list_transform(
      list_filter(CASE WHEN json_type(j, '$.regeocode') = 'OBJECT' AND json_type(j, '$.regeocode.pois') = 'ARRAY'
                       THEN json_extract(j, '$.regeocode.pois[*]') END, lambda x: json_type(x) = 'OBJECT'),
      lambda x: {'businessarea': CASE WHEN json_type(x, '$.businessarea') IS NULL OR json_type(x, '$.businessarea') = 'NULL' THEN NULL
                                      WHEN json_type(x, '$.businessarea') = 'VARCHAR' THEN json_extract_string(x, '$.businessarea')
                                      ELSE CAST(json_extract(x, '$.businessarea') AS VARCHAR) END,
                 'type': json_extract_string(x, '$.type')}), []) AS pois,
    coalesce(list_transform(
      list_filter(CASE WHEN json_type(j, '$.regeocode') = 'OBJECT' AND json_type(j, '$.regeocode.addressComponent') = 'OBJECT'
                        AND json_type(j, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
                       THEN json_extract(j, '$.regeocode.addressComponent.businessAreas[*]') END,
                  lambda x: json_type(x) = 'OBJECT' AND json_extract_string(x, '$.name') IS NOT NULL),
      lambda x: json_extract_string(x, '$.name')), []) AS area_names
  FROM g)
SELECT response_id, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 0) & 31) + 1 AS INTEGER), 1) AS geohash, area_names AS areas FROM p WHERE coalesce(status <> 0, false) AND has_regeocode
