-- Unmarked MT4 trades held from 0 s up to, but excluding, 60 s.
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1')))
SELECT ticket, login, symbol, cmd, open_time, close_time,
       (epoch_us(close_time) - epoch_us(open_time)) / 1e6 AS hold_seconds
FROM v WHERE close_time >= open_time AND close_time - open_time < INTERVAL 60 SECOND
