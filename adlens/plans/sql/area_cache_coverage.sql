-- Events the area cache can serve, by status.
WITH e AS (SELECT CASE WHEN (coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 73 AND 135 AND coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) BETWEEN 3 AND 54) THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((((((((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(long, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(long, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-180)) / 360.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205) << 1) | (((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) | ((((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) | ((((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) | ((((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) | ((((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) | ((least(greatest(CAST(floor((coalesce(CASE WHEN regexp_matches(lat, '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(lat, '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END, 0.0) - (-90)) / 180.0 * 1048576.0) AS BIGINT), 0), 1048575)) << 16)) & 281470681808895) << 8)) & 71777214294589695) << 4)) & 1085102592571150095) << 2)) & 3689348814741910323) << 1)) & 6148914691236517205))) >> 0) & 31) + 1 AS INTEGER), 1) END AS gh FROM bid_events),
s AS (SELECT e.gh, CASE WHEN e.gh IS NULL THEN 'unlocated' WHEN c.geohash IS NULL THEN 'miss' WHEN c.areas = '' THEN 'empty' ELSE 'hit' END AS status FROM e LEFT JOIN area_cache c ON c.geohash = e.gh)
SELECT status, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT gh) AS BIGINT) AS cells FROM s GROUP BY 1
