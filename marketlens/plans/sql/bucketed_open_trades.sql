-- Unmarked MT4 market orders and MT5 openings with their 30 s slot.
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1'))),
d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
ot AS (SELECT login, ticket AS trade_id, open_time, symbol, cmd AS action, 'MT4' AS platform FROM v WHERE cmd IN (0, 1)
       UNION ALL
       SELECT login, positionid, time, symbol, action, 'MT5' FROM u WHERE entry = 0),
b AS (SELECT *, make_timestamp((floor(epoch_us(open_time) / 30000000) * 30000000)::BIGINT) AS time_bucket FROM ot)
SELECT * FROM b
