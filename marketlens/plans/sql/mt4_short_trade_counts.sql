-- Per login, unmarked MT4 trades held under a minute.
WITH t AS (SELECT DISTINCT * FROM mt4_trades),
v AS (SELECT * FROM t WHERE ticket NOT IN (SELECT ticket FROM mt4_marks WHERE starts_with(type, '1')))
SELECT login, count(*)::BIGINT AS deals_1_minute FROM v WHERE close_time >= open_time AND close_time - open_time < INTERVAL 60 SECOND GROUP BY login
