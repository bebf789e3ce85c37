-- Empty and unparsable numeric fields per column over loaded lines.
WITH k AS (SELECT string_split(line, ',') AS f FROM bid_log_lines WHERE len(string_split(line, ',')) >= 85 AND length(line) >= 85)
SELECT 'advertisersid' AS column_name, CAST(count_if(f[2] = '') AS BIGINT) AS empty_values, CAST(count_if(f[2] <> '' AND (CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adorderid' AS column_name, CAST(count_if(f[3] = '') AS BIGINT) AS empty_values, CAST(count_if(f[3] <> '' AND (CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adcreativeid' AS column_name, CAST(count_if(f[4] = '') AS BIGINT) AS empty_values, CAST(count_if(f[4] <> '' AND (CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adplatformproviderid' AS column_name, CAST(count_if(f[5] = '') AS BIGINT) AS empty_values, CAST(count_if(f[5] <> '' AND (CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'putinmodeltype' AS column_name, CAST(count_if(f[8] = '') AS BIGINT) AS empty_values, CAST(count_if(f[8] <> '' AND (CASE WHEN regexp_matches(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'requestmode' AS column_name, CAST(count_if(f[9] = '') AS BIGINT) AS empty_values, CAST(count_if(f[9] <> '' AND (CASE WHEN regexp_matches(f[9], '^[+-]?[0-9]+$') THEN TRY_CAST(f[9] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adprice' AS column_name, CAST(count_if(f[10] = '') AS BIGINT) AS empty_values, CAST(count_if(f[10] <> '' AND (CASE WHEN regexp_matches(f[10], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[10], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adppprice' AS column_name, CAST(count_if(f[11] = '') AS BIGINT) AS empty_values, CAST(count_if(f[11] <> '' AND (CASE WHEN regexp_matches(f[11], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[11], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'client' AS column_name, CAST(count_if(f[18] = '') AS BIGINT) AS empty_values, CAST(count_if(f[18] <> '' AND (CASE WHEN regexp_matches(f[18], '^[+-]?[0-9]+$') THEN TRY_CAST(f[18] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'pw' AS column_name, CAST(count_if(f[21] = '') AS BIGINT) AS empty_values, CAST(count_if(f[21] <> '' AND (CASE WHEN regexp_matches(f[21], '^[+-]?[0-9]+$') THEN TRY_CAST(f[21] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'ph' AS column_name, CAST(count_if(f[22] = '') AS BIGINT) AS empty_values, CAST(count_if(f[22] <> '' AND (CASE WHEN regexp_matches(f[22], '^[+-]?[0-9]+$') THEN TRY_CAST(f[22] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'ispid' AS column_name, CAST(count_if(f[27] = '') AS BIGINT) AS empty_values, CAST(count_if(f[27] <> '' AND (CASE WHEN regexp_matches(f[27], '^[+-]?[0-9]+$') THEN TRY_CAST(f[27] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'networkmannerid' AS column_name, CAST(count_if(f[29] = '') AS BIGINT) AS empty_values, CAST(count_if(f[29] <> '' AND (CASE WHEN regexp_matches(f[29], '^[+-]?[0-9]+$') THEN TRY_CAST(f[29] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'iseffective' AS column_name, CAST(count_if(f[31] = '') AS BIGINT) AS empty_values, CAST(count_if(f[31] <> '' AND (CASE WHEN regexp_matches(f[31], '^[+-]?[0-9]+$') THEN TRY_CAST(f[31] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'isbilling' AS column_name, CAST(count_if(f[32] = '') AS BIGINT) AS empty_values, CAST(count_if(f[32] <> '' AND (CASE WHEN regexp_matches(f[32], '^[+-]?[0-9]+$') THEN TRY_CAST(f[32] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adspacetype' AS column_name, CAST(count_if(f[33] = '') AS BIGINT) AS empty_values, CAST(count_if(f[33] <> '' AND (CASE WHEN regexp_matches(f[33], '^[+-]?[0-9]+$') THEN TRY_CAST(f[33] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'devicetype' AS column_name, CAST(count_if(f[35] = '') AS BIGINT) AS empty_values, CAST(count_if(f[35] <> '' AND (CASE WHEN regexp_matches(f[35], '^[+-]?[0-9]+$') THEN TRY_CAST(f[35] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'processnode' AS column_name, CAST(count_if(f[36] = '') AS BIGINT) AS empty_values, CAST(count_if(f[36] <> '' AND (CASE WHEN regexp_matches(f[36], '^[+-]?[0-9]+$') THEN TRY_CAST(f[36] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'apptype' AS column_name, CAST(count_if(f[37] = '') AS BIGINT) AS empty_values, CAST(count_if(f[37] <> '' AND (CASE WHEN regexp_matches(f[37], '^[+-]?[0-9]+$') THEN TRY_CAST(f[37] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'paymode' AS column_name, CAST(count_if(f[39] = '') AS BIGINT) AS empty_values, CAST(count_if(f[39] <> '' AND (CASE WHEN regexp_matches(f[39], '^[+-]?[0-9]+$') THEN TRY_CAST(f[39] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'isbid' AS column_name, CAST(count_if(f[40] = '') AS BIGINT) AS empty_values, CAST(count_if(f[40] <> '' AND (CASE WHEN regexp_matches(f[40], '^[+-]?[0-9]+$') THEN TRY_CAST(f[40] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'bidprice' AS column_name, CAST(count_if(f[41] = '') AS BIGINT) AS empty_values, CAST(count_if(f[41] <> '' AND (CASE WHEN regexp_matches(f[41], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[41], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'winprice' AS column_name, CAST(count_if(f[42] = '') AS BIGINT) AS empty_values, CAST(count_if(f[42] <> '' AND (CASE WHEN regexp_matches(f[42], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[42], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'iswin' AS column_name, CAST(count_if(f[43] = '') AS BIGINT) AS empty_values, CAST(count_if(f[43] <> '' AND (CASE WHEN regexp_matches(f[43], '^[+-]?[0-9]+$') THEN TRY_CAST(f[43] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'rate' AS column_name, CAST(count_if(f[45] = '') AS BIGINT) AS empty_values, CAST(count_if(f[45] <> '' AND (CASE WHEN regexp_matches(f[45], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[45], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'cnywinprice' AS column_name, CAST(count_if(f[46] = '') AS BIGINT) AS empty_values, CAST(count_if(f[46] <> '' AND (CASE WHEN regexp_matches(f[46], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[46], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'isqualityapp' AS column_name, CAST(count_if(f[58] = '') AS BIGINT) AS empty_values, CAST(count_if(f[58] <> '' AND (CASE WHEN regexp_matches(f[58], '^[+-]?[0-9]+$') THEN TRY_CAST(f[58] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'bidfloor' AS column_name, CAST(count_if(f[59] = '') AS BIGINT) AS empty_values, CAST(count_if(f[59] <> '' AND (CASE WHEN regexp_matches(f[59], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[59], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'aw' AS column_name, CAST(count_if(f[60] = '') AS BIGINT) AS empty_values, CAST(count_if(f[60] <> '' AND (CASE WHEN regexp_matches(f[60], '^[+-]?[0-9]+$') THEN TRY_CAST(f[60] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'ah' AS column_name, CAST(count_if(f[61] = '') AS BIGINT) AS empty_values, CAST(count_if(f[61] <> '' AND (CASE WHEN regexp_matches(f[61], '^[+-]?[0-9]+$') THEN TRY_CAST(f[61] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'iptype' AS column_name, CAST(count_if(f[74] = '') AS BIGINT) AS empty_values, CAST(count_if(f[74] <> '' AND (CASE WHEN regexp_matches(f[74], '^[+-]?[0-9]+$') THEN TRY_CAST(f[74] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'initbidprice' AS column_name, CAST(count_if(f[75] = '') AS BIGINT) AS empty_values, CAST(count_if(f[75] <> '' AND (CASE WHEN regexp_matches(f[75], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[75], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adpayment' AS column_name, CAST(count_if(f[76] = '') AS BIGINT) AS empty_values, CAST(count_if(f[76] <> '' AND (CASE WHEN regexp_matches(f[76], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[76], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'agentrate' AS column_name, CAST(count_if(f[77] = '') AS BIGINT) AS empty_values, CAST(count_if(f[77] <> '' AND (CASE WHEN regexp_matches(f[77], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[77], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'lomarkrate' AS column_name, CAST(count_if(f[78] = '') AS BIGINT) AS empty_values, CAST(count_if(f[78] <> '' AND (CASE WHEN regexp_matches(f[78], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[78], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'adxrate' AS column_name, CAST(count_if(f[79] = '') AS BIGINT) AS empty_values, CAST(count_if(f[79] <> '' AND (CASE WHEN regexp_matches(f[79], '^[\x{00}-\x{20}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?[\x{00}-\x{20}]*$') THEN TRY_CAST(regexp_replace(regexp_replace(f[79], '^[\x{00}-\x{20}]*|[\x{00}-\x{20}]*$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_values FROM k
UNION ALL SELECT 'mediatype' AS column_name, CAST(count_if(f[85] = '') AS BIGINT) AS empty_values, CAST(count_if(f[85] <> '' AND (CASE WHEN regexp_matches(f[85], '^[+-]?[0-9]+$') THEN TRY_CAST(f[85] AS INTEGER) END) IS NULL) AS BIGINT) AS bad_values FROM k
