-- MT5 positions with a timed opening and no timed closing.
WITH d AS (SELECT DISTINCT * FROM mt5_deals WHERE positionid IS NOT NULL AND positionid <> 0)
SELECT positionid, login, min(time) FILTER (WHERE entry = 0) AS open_time,
       count(time) FILTER (WHERE entry = 0)::BIGINT AS openings
FROM d GROUP BY positionid, login
HAVING count(time) FILTER (WHERE entry = 0) > 0 AND count(time) FILTER (WHERE entry = 1) = 0
