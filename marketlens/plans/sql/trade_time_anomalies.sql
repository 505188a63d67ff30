-- MT4 trades without open time or closing before opening; MT5 positions closing before opening.
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
d AS (SELECT DISTINCT * FROM mt5_deals WHERE positionid IS NOT NULL),
p AS (SELECT positionid, login, min(CASE WHEN entry = 0 THEN time END) AS open_time,
             max(CASE WHEN entry = 1 THEN time END) AS close_time FROM d GROUP BY positionid, login)
SELECT 'MT4' AS platform, ticket AS trade_id, login, open_time, close_time,
       CASE WHEN open_time IS NULL THEN 'missing_open' ELSE 'close_before_open' END AS issue
FROM t WHERE open_time IS NULL OR (close_time IS NOT NULL AND close_time < open_time)
UNION ALL
SELECT 'MT5', positionid, login, open_time, close_time, 'close_before_open' FROM p
WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND close_time < open_time
