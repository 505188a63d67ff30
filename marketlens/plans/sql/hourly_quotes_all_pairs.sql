-- One hourly row per entry of each accepted payload's quotes object.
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
k AS (SELECT ts, q, unnest(json_keys(q)) AS pair FROM n WHERE ts IS NOT NULL AND q IS NOT NULL)
SELECT make_timestamp((floor((ts + 10800) / 3600)::BIGINT * 3600) * 1000000) AS date_time, pair AS currency_pair, CASE WHEN json_type(q, '$."' || pair || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(q, '$."' || pair || '"')::DOUBLE END AS rate FROM k
