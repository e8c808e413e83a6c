WITH edges AS (
    SELECT DISTINCT username AS fan, followed_username AS idol FROM user_action
    WHERE kind = 'follow' AND status = 'accepted' AND username <> followed_username
)
SELECT username,
       (SELECT count(*) FROM edges WHERE idol = username) AS followers,
       (SELECT count(*) FROM edges WHERE fan = username) AS follows,
       (SELECT count(*) FROM (FROM edges INTERSECT SELECT idol, fan FROM edges) WHERE fan = username) AS mutuals
FROM (SELECT fan AS username FROM edges UNION SELECT idol FROM edges)
