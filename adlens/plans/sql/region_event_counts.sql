-- Events per province and city.
SELECT CAST(count(*) AS BIGINT) AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM bid_events GROUP BY 2, 3 ORDER BY 2, 3
