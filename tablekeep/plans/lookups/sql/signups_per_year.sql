SELECT year(created_at)::INT AS signup_year, count(*) AS signups FROM (SELECT DISTINCT * FROM user_account) GROUP BY ALL
