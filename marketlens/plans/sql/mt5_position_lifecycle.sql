-- Unmarked MT5 positions with first opening and last closing.
WITH d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
p AS (SELECT * FROM (SELECT positionid, login, min(CASE WHEN entry = 0 THEN time END) AS open_time,
                max(CASE WHEN entry = 1 THEN time END) AS close_time
         FROM u GROUP BY positionid, login) WHERE open_time IS NOT NULL AND close_time IS NOT NULL)
SELECT positionid, login, open_time, close_time FROM p
