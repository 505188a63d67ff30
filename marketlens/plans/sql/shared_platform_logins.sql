-- Logins found on both platforms.
WITH a AS (SELECT login, count(DISTINCT ticket)::BIGINT AS mt4_trades FROM mt4_trades WHERE login IS NOT NULL GROUP BY login),
b AS (SELECT login, count(DISTINCT deal)::BIGINT AS mt5_deals FROM mt5_deals WHERE login IS NOT NULL GROUP BY login)
SELECT a.login, mt4_trades, mt5_deals FROM a JOIN b ON a.login = b.login
