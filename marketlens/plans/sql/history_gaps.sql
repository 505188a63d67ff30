-- Days without a backfilled rate between each pair's first and last day (as of 2025-01-01).
WITH c AS (
  SELECT date_time, http_status, raw_response,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN raw_response IS NULL OR regexp_matches(raw_response, '^\s*$') THEN 'no_body'
              WHEN NOT json_valid(raw_response) THEN 'not_json'
              WHEN json_type(raw_response) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(raw_response, '$.success') = 'BOOLEAN'
                            AND json_extract(raw_response, '$.success')::VARCHAR = 'true', false) THEN 'ok'
              ELSE 'not_success' END AS reason
  FROM range_responses),
docs AS (
  SELECT date_time AS fetched_at, raw_response AS r,
         CASE WHEN json_type(raw_response, '$.source') = 'VARCHAR'
              THEN json_extract_string(raw_response, '$.source') END AS source,
         json_extract(raw_response, '$.quotes') AS q
  FROM c WHERE reason = 'ok' AND json_type(raw_response, '$.quotes') = 'OBJECT'),
days AS (SELECT fetched_at, r, source, q, unnest(json_keys(q)) AS day_key FROM docs),
v AS (SELECT fetched_at, r, source, day_key, json_extract(q, '$."' || day_key || '"') AS dv FROM days),
bad AS (SELECT DISTINCT fetched_at, r FROM v WHERE json_type(dv) IS DISTINCT FROM 'OBJECT'),
cand AS (
  SELECT try_strptime(day_key, '%Y-%m-%d')::DATE AS date, coalesce(source, '') || 'USD' AS currency_pair,
         CASE WHEN json_type(dv, '$."' || coalesce(source, '') || 'USD' || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(dv, '$."' || coalesce(source, '') || 'USD' || '"')::DOUBLE END AS rate, fetched_at
  FROM v WHERE json_type(dv) = 'OBJECT' AND (fetched_at, r) NOT IN (SELECT (fetched_at, r) FROM bad)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, currency_pair ORDER BY fetched_at DESC, rate DESC) AS k
  FROM cand WHERE rate IS NOT NULL AND rate <> 0
    AND date BETWEEN DATE '2025-01-01' - INTERVAL 180 DAY AND DATE '2025-01-01' - INTERVAL 1 DAY),
b AS (SELECT date, currency_pair, rate FROM ranked WHERE k = 1),
span AS (SELECT currency_pair, min(date) AS lo, max(date) AS hi FROM b GROUP BY currency_pair),
cal AS (SELECT currency_pair, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS missing_date FROM span)
SELECT currency_pair, missing_date FROM cal
WHERE (currency_pair, missing_date) NOT IN (SELECT (currency_pair, date) FROM b)
