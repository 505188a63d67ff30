-- Distinct MT5 deals of unflagged positions, with NOT IN null semantics.
WITH d AS (SELECT DISTINCT * FROM mt5_deals),
u AS (SELECT * FROM d WHERE positionid NOT IN (SELECT positionid FROM mt5_marks WHERE starts_with(type, '1')))
SELECT * FROM u
