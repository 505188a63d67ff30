-- Bursts: runs of one platform, login and symbol's open trades at most 10 s apart (lag and running sum).
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1'))),
d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
ot AS (SELECT login, ticket AS trade_id, open_time, symbol, cmd AS action, 'MT4' AS platform FROM v WHERE cmd IN (0, 1)
       UNION ALL
       SELECT login, positionid, time, symbol, action, 'MT5' FROM u WHERE entry = 0),
b AS (SELECT *, make_timestamp((floor(epoch_us(open_time) / 30000000) * 30000000)::BIGINT) AS time_bucket FROM ot),
o AS (SELECT platform, login, symbol, action, open_time FROM b
      WHERE login IS NOT NULL AND symbol IS NOT NULL AND open_time IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(open_time) - lag(epoch_us(open_time))
                          OVER (PARTITION BY platform, login, symbol ORDER BY open_time) <= 10000000
                     THEN 0 ELSE 1 END AS new_burst FROM o),
s AS (SELECT *, sum(new_burst) OVER (PARTITION BY platform, login, symbol ORDER BY open_time
                                     ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT platform, login, symbol, min(open_time) AS burst_start, max(open_time) AS burst_end,
       count(*)::BIGINT AS trades, count(*) FILTER (WHERE action = 0)::BIGINT AS buys,
       count(*) FILTER (WHERE action = 1)::BIGINT AS sells
FROM s GROUP BY platform, login, symbol, burst HAVING count(*) >= 2
