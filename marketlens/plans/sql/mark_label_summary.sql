-- Per platform and label text: marks, flagging, and marks naming a known trade.
SELECT 'MT4' AS platform, type, count(*)::BIGINT AS marks, coalesce(starts_with(type, '1'), false) AS flagged,
       count(*) FILTER (WHERE ticket IN (SELECT ticket FROM mt4_trades))::BIGINT AS matched
FROM mt4_marks GROUP BY type
UNION ALL
SELECT 'MT5', type, count(*), coalesce(starts_with(type, '1'), false),
       count(*) FILTER (WHERE positionid IN (SELECT positionid FROM mt5_deals WHERE positionid IS NOT NULL))
FROM mt5_marks GROUP BY type
