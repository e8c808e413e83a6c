WITH asked AS (SELECT username AS fan, followed_username AS idol, status FROM user_action WHERE kind = 'follow'),
edges AS (SELECT DISTINCT fan, idol FROM asked WHERE status = 'accepted' AND fan <> idol)
SELECT near.fan AS username,
       row_number() OVER (PARTITION BY near.fan ORDER BY count(*) DESC, far.idol)::INT AS rank_no,
       far.idol AS suggested_username, count(*) AS paths
FROM edges near
JOIN edges far ON far.fan = near.idol AND far.idol <> near.fan
ANTI JOIN asked ON asked.fan = near.fan AND asked.idol = far.idol
GROUP BY near.fan, far.idol
QUALIFY rank_no <= 3
