-- Source head-end addresses against the target's OLTs.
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
, tgt AS (
  SELECT json_extract_string(e, '$.ipAddress') AS ip, count(*) AS target_olts,
         arg_min(json_extract(e, '$.id')::BIGINT, pos) AS target_id
  FROM el WHERE endpoint = 'ispmanager/olt' AND json_extract_string(e, '$.ipAddress') IS NOT NULL GROUP BY 1
), src AS (
  SELECT o.ip, count(*) AS source_olts,
         sum((SELECT count(*) FROM reservation_onu r WHERE r.id_olt = o.id_olt)) AS terminals
  FROM olt o WHERE o.ip IS NOT NULL GROUP BY o.ip
)
SELECT coalesce(src.ip, tgt.ip) AS ip,
       CASE WHEN src.ip IS NOT NULL AND tgt.ip IS NOT NULL THEN 'BOTH' WHEN src.ip IS NOT NULL THEN 'SOURCE_ONLY'
            ELSE 'TARGET_ONLY' END AS status,
       coalesce(src.source_olts, 0) AS source_olts, coalesce(tgt.target_olts, 0) AS target_olts, tgt.target_id,
       coalesce(src.terminals, 0) AS terminals
FROM src FULL OUTER JOIN tgt ON src.ip = tgt.ip
