-- Coordinated login pairs: found with equal logins merged, with accounts per platform, or both.
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1'))),
d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1'))),
ot AS (SELECT login, ticket AS trade_id, open_time, symbol, cmd AS action, 'MT4' AS platform FROM v WHERE cmd IN (0, 1)
       UNION ALL
       SELECT login, positionid, time, symbol, action, 'MT5' FROM u WHERE entry = 0),
b AS (SELECT *, make_timestamp((floor(epoch_us(open_time) / 30000000) * 30000000)::BIGINT) AS time_bucket FROM ot),
m AS (SELECT a.platform AS platform1, a.login AS login1, c.platform AS platform2, c.login AS login2, a.time_bucket, a.symbol
      FROM b a JOIN b c ON a.time_bucket = c.time_bucket AND a.symbol = c.symbol
           AND (a.platform < c.platform OR (a.platform = c.platform AND a.login < c.login))
           AND a.action <> c.action AND a.login IS NOT NULL AND c.login IS NOT NULL),
merged_m AS (SELECT a.login AS login1, c.login AS login2, a.time_bucket, a.symbol
             FROM b a JOIN b c ON a.time_bucket = c.time_bucket AND a.symbol = c.symbol
                  AND a.login < c.login AND a.action <> c.action),
merged AS (SELECT DISTINCT login1, login2 FROM merged_m GROUP BY login1, login2, time_bucket, symbol HAVING count(*) > 10),
aware AS (SELECT DISTINCT least(login1, login2) AS login1, greatest(login1, login2) AS login2 FROM (
            SELECT platform1, login1, platform2, login2 FROM m
            GROUP BY platform1, login1, platform2, login2, time_bucket, symbol HAVING count(*) > 10)
          WHERE login1 <> login2)
SELECT coalesce(merged.login1, aware.login1) AS login1, coalesce(merged.login2, aware.login2) AS login2,
       merged.login1 IS NOT NULL AS merged, aware.login1 IS NOT NULL AS platform_aware
FROM merged FULL JOIN aware ON merged.login1 = aware.login1 AND merged.login2 = aware.login2
