-- Accepted date-range documents flattened to one row per document and object-valued day.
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
v AS (SELECT fetched_at, r, source, day_key, json_extract(q, '$."' || day_key || '"') AS dv FROM days)
SELECT fetched_at, source, try_strptime(day_key, '%Y-%m-%d')::DATE AS date, source || 'USD' AS currency_pair,
       CASE WHEN source IS NOT NULL THEN CASE WHEN json_type(dv, '$."' || source || 'USD' || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(dv, '$."' || source || 'USD' || '"')::DOUBLE END END AS rate
FROM v WHERE json_type(dv) = 'OBJECT'
