-- Matches per login pair, slot and symbol; groups above 10 only (brute force).
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1'))),
d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
ot AS (SELECT login, ticket AS trade_id, open_time, symbol, cmd AS action, 'MT4' AS platform FROM v WHERE cmd IN (0, 1)
       UNION ALL
       SELECT login, positionid, time, symbol, action, 'MT5' FROM u WHERE entry = 0),
b AS (SELECT *, make_timestamp((floor(epoch_us(open_time) / 30000000) * 30000000)::BIGINT) AS time_bucket FROM ot),
m AS (SELECT a.login AS login1, a.platform AS platform1, a.trade_id AS trade_id1, a.open_time AS open_time1,
             a.action AS action1, c.login AS login2, c.platform AS platform2, c.trade_id AS trade_id2,
             c.open_time AS open_time2, c.action AS action2, a.time_bucket, a.symbol
      FROM b a JOIN b c ON a.time_bucket = c.time_bucket AND a.symbol = c.symbol
           AND a.login < c.login AND a.action <> c.action),
g AS (SELECT login1, login2, time_bucket, symbol, count(*)::BIGINT AS pair_count FROM m
      GROUP BY login1, login2, time_bucket, symbol HAVING count(*) > 10)
SELECT * FROM g
