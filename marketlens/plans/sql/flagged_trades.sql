-- Every flagging mark of both platforms (label text starting with '1').
SELECT 'MT4' AS platform, ticket AS trade_id, type FROM mt4_marks WHERE starts_with(type, '1')
UNION ALL
SELECT 'MT5', positionid, type FROM mt5_marks WHERE starts_with(type, '1')
