-- Null or repeated primary keys of the four trade tables.
SELECT 'mt4_trades' AS table_name, ticket AS key_value, count(*)::BIGINT AS n_rows,
       count(DISTINCT (ticket, login, open_time, close_time, symbol, cmd))::BIGINT AS n_distinct
FROM mt4_trades GROUP BY ticket HAVING count(*) > 1 OR ticket IS NULL
UNION ALL
SELECT 'mt4_marks', ticket, count(*), count(DISTINCT (ticket, type)) FROM mt4_marks
GROUP BY ticket HAVING count(*) > 1 OR ticket IS NULL
UNION ALL
SELECT 'mt5_deals', deal, count(*), count(DISTINCT (deal, positionid, login, time, symbol, action, entry))
FROM mt5_deals GROUP BY deal HAVING count(*) > 1 OR deal IS NULL
UNION ALL
SELECT 'mt5_marks', positionid, count(*), count(DISTINCT (positionid, type)) FROM mt5_marks
GROUP BY positionid HAVING count(*) > 1 OR positionid IS NULL
