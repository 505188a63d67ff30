-- One quote per hour and pair: earliest fetch, then smallest rate.
WITH c AS (
  SELECT date_time, http_status, raw_response,
         CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
              WHEN raw_response IS NULL OR regexp_matches(raw_response, '^\s*$') THEN 'no_body'
              WHEN NOT json_valid(raw_response) THEN 'not_json'
              WHEN json_type(raw_response) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(raw_response, '$.success') = 'BOOLEAN'
                            AND json_extract(raw_response, '$.success')::VARCHAR = 'true', false) THEN 'ok'
              ELSE 'not_success' END AS reason
  FROM live_responses),
n AS (
  SELECT date_time AS fetched_at, raw_response AS r,
         CASE WHEN json_type(raw_response, '$.timestamp') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(raw_response, '$.timestamp')::BIGINT END AS ts,
         CASE WHEN json_type(raw_response, '$.source') = 'VARCHAR'
              THEN json_extract_string(raw_response, '$.source') END AS src,
         CASE WHEN json_type(raw_response, '$.quotes') = 'OBJECT' THEN json_extract(raw_response, '$.quotes') END AS q
  FROM c WHERE reason = 'ok'),
d AS (
  SELECT fetched_at, make_timestamp((floor((coalesce(ts, 0) + 10800) / 3600)::BIGINT * 3600) * 1000000) AS date_time, coalesce(src, '') || 'USD' AS currency_pair,
         coalesce(CASE WHEN json_type(q, '$."' || coalesce(src, '') || 'USD' || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(q, '$."' || coalesce(src, '') || 'USD' || '"')::DOUBLE END, 0.0) AS rate
  FROM n),
r AS (SELECT *, row_number() OVER (PARTITION BY date_time, currency_pair ORDER BY fetched_at, rate) AS k FROM d)
SELECT date_time, currency_pair, rate, fetched_at FROM r WHERE k = 1
