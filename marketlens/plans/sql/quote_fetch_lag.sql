-- Fetch lag of accepted live responses per Moscow fetch day.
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
l AS (SELECT fetched_at::DATE AS day, epoch(fetched_at)::BIGINT - (ts + 10800) AS lag FROM n WHERE ts IS NOT NULL)
SELECT day, count(*)::BIGINT AS responses, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative_lag, max(lag)::BIGINT AS max_lag_seconds
FROM l GROUP BY day
