-- Each user's stored profile of the largest day.
SELECT user_key, day, tags FROM (SELECT DISTINCT user_key, day, tags FROM daily_profiles) h QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY day DESC) = 1
