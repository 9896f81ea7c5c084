-- Deduplicated source boxes with the target's first box of the same name.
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
, boxes AS (
  SELECT id_nap, codigo FROM (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY id_nap) AS rn FROM nap) WHERE rn = 1
), tc AS (
  SELECT name, pos, id, lat, lon FROM (
    SELECT json_extract_string(e, '$.name') AS name, pos, json_extract(e, '$.id')::BIGINT AS id,
           json_extract(e, '$.latitude')::DOUBLE AS lat, json_extract(e, '$.longitude')::DOUBLE AS lon
    FROM el WHERE endpoint = 'ospmanager/projects/7/ctos')
  WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos) = 1
)
SELECT b.id_nap, b.codigo, tc.pos AS cto_pos, tc.id AS cto_id, tc.lat AS cto_latitude, tc.lon AS cto_longitude
FROM boxes b LEFT JOIN tc ON tc.name = b.codigo
