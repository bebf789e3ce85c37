-- Event count lines per province and city.
SELECT '(' || CAST(count(*) AS VARCHAR) || ',(' || coalesce(provincename, '') || ',' || coalesce(cityname, '') || '))' AS line
FROM bid_events GROUP BY coalesce(provincename, ''), coalesce(cityname, '')
