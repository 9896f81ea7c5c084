-- Catalog entry per terminal model, with the terminals carrying it.
WITH usable AS (
  SELECT endpoint, page, fetched_at, body,
         CASE WHEN json_type(body) = 'ARRAY' THEN body::JSON
              WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items')
              WHEN json_type(body, '$.content') = 'ARRAY' THEN json_extract(body, '$.content') END AS arr
  FROM api_responses
  WHERE method = 'GET' AND status = 200 AND coalesce(json_valid(body), false)
), cur AS (
  SELECT * FROM usable WHERE arr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY endpoint, page ORDER BY fetched_at DESC, body DESC) = 1
), offs AS (
  SELECT endpoint, page, arr,
         coalesce(sum(json_array_length(arr)) OVER (PARTITION BY endpoint ORDER BY page NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
  FROM cur
), el AS (
  SELECT endpoint, page, i AS idx, o + i AS pos, json_extract(arr, '$[' || i || ']') AS e
  FROM offs, range(0, json_array_length(arr)::BIGINT) AS g(i)
)
, cat AS (
  SELECT json_extract_string(e, '$.model') AS model, arg_min(json_extract(e, '$.id')::BIGINT, pos) AS type_id,
         arg_min(json_extract_string(e, '$.connectorType'), pos) AS connector_type, count(*) AS entries
  FROM el WHERE endpoint = 'ospmanager/onu-types' AND json_extract_string(e, '$.model') IS NOT NULL GROUP BY 1
)
SELECT m.model, m.terminals, cat.type_id, cat.connector_type, coalesce(cat.entries, 0) AS entries
FROM (SELECT onu_type_name AS model, count(*) AS terminals FROM reservation_onu
      WHERE onu_type_name IS NOT NULL GROUP BY 1) m
LEFT JOIN cat ON cat.model = m.model
