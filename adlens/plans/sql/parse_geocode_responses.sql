-- Status, places and business-area names of each stored geocoder response.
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
SELECT response_id, status, has_regeocode, pois, area_names FROM p
