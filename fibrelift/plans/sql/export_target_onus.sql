-- Every terminal record the target holds, flat; ports and sensors as JSON text.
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
SELECT pos, json_extract(e, '$.id')::BIGINT AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.macAddress') AS macAddress, json_extract(e, '$.latitude')::DOUBLE AS latitude,
       json_extract(e, '$.longitude')::DOUBLE AS longitude, CAST(json_extract(e, '$.ports') AS VARCHAR) AS ports,
       CAST(json_extract(e, '$.sensors') AS VARCHAR) AS sensors, json_extract(e, '$.type')::BIGINT AS type
FROM el WHERE endpoint = 'ospmanager/projects/7/onus'
  AND EXISTS (SELECT 1 FROM el p WHERE p.endpoint = 'ospmanager/projects' AND json_extract(p.e, '$.id') IS NOT NULL)
