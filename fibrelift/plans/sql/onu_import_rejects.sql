-- Terminals the terminal import does not send, with the first reason.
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
, box AS (
  SELECT r.id_reservation_onu, n.codigo AS box_code
  FROM reservation_onu r
  JOIN cross_port c ON c.id_cross_port = r.id_cross_port
  JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
  JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
  JOIN nap n ON n.id_nap = ns.id_nap
), names AS (
  SELECT DISTINCT json_extract_string(e, '$.name') AS name FROM el WHERE endpoint = 'ospmanager/projects/7/ctos'
), models AS (
  SELECT DISTINCT json_extract_string(e, '$.model') AS model FROM el WHERE endpoint = 'ospmanager/onu-types'
), t AS (
  SELECT r.id_reservation_onu, r.mac, b.box_code, r.onu_type_name AS model,
         CASE WHEN b.box_code IS NULL THEN 'NO_BOX'
              WHEN b.box_code NOT IN (SELECT name FROM names WHERE name IS NOT NULL) THEN 'BOX_NOT_IN_TARGET'
              WHEN r.onu_type_name IS NULL OR r.onu_type_name NOT IN (SELECT model FROM models WHERE model IS NOT NULL)
                THEN 'UNKNOWN_MODEL' END AS reason
  FROM reservation_onu r LEFT JOIN box b ON b.id_reservation_onu = r.id_reservation_onu
)
SELECT * FROM t WHERE reason IS NOT NULL
