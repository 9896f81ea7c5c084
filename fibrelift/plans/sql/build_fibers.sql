-- One fibre payload per target terminal whose path reaches a box port.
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
), paths AS (
  SELECT r.id_reservation_onu, r.mac, s.codigo AS splitter_code, n.codigo AS box_code,
         CAST(coalesce(ns.salida, 0) - 1 AS VARCHAR) AS want
  FROM reservation_onu r
  JOIN cross_port c ON c.id_cross_port = r.id_cross_port
  JOIN splitter s ON s.id_splitter = c.id_splitter
  JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
  JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
  JOIN nap n ON n.id_nap = ns.id_nap
  WHERE r.mac IS NOT NULL
), ctos AS (
  SELECT pos, json_extract_string(e, '$.name') AS name, e FROM el WHERE endpoint = 'ospmanager/projects/7/ctos'
), first_cto AS (
  SELECT c.name, c.pos AS cto_pos, coalesce(json_extract(c.e, '$.latitude')::DOUBLE, 0.0) AS lat,
         coalesce(json_extract(c.e, '$.longitude')::DOUBLE, 0.0) AS lon
  FROM ctos c JOIN (SELECT name, min(pos) AS p FROM ctos WHERE name IS NOT NULL GROUP BY name) m ON m.p = c.pos
), spl AS (
  SELECT c.pos AS cto_pos, j AS sidx, json_extract_string(c.e, '$.splitters[' || j || '].name') AS s_name,
         json_extract(c.e, '$.splitters[' || j || '].ports') AS ports
  FROM ctos c, range(0, coalesce(json_array_length(c.e, '$.splitters'), 0)::BIGINT) AS g(j)
), prt AS (
  SELECT cto_pos, sidx, s_name, k AS pidx, json_extract(ports, '$[' || k || '].id')::BIGINT AS port_id,
         json_extract_string(ports, '$[' || k || '].name') AS p_name
  FROM spl, range(0, coalesce(json_array_length(ports), 0)::BIGINT) AS g(k)
)
, cand AS (
  SELECT p.mac, p.id_reservation_onu, f.cto_pos, f.lat, f.lon, prt.sidx, prt.pidx, prt.port_id
  FROM paths p JOIN first_cto f ON f.name = p.box_code
  JOIN prt ON prt.cto_pos = f.cto_pos AND prt.s_name = p.splitter_code
   AND regexp_matches(prt.p_name, 'output port ' || p.want || '([^0-9]|$)')
), first_port AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY id_reservation_onu, sidx ORDER BY pidx) = 1
), last_match AS (
  SELECT * FROM first_port QUALIFY row_number() OVER (PARTITION BY mac ORDER BY id_reservation_onu DESC, sidx DESC) = 1
), st AS (
  SELECT p.mac,
         CASE WHEN f.cto_pos IS NULL THEN 1
              WHEN NOT EXISTS (SELECT 1 FROM spl WHERE spl.cto_pos = f.cto_pos AND spl.s_name = p.splitter_code) THEN 2
              WHEN NOT EXISTS (SELECT 1 FROM cand WHERE cand.id_reservation_onu = p.id_reservation_onu) THEN 3
              ELSE 4 END AS stage
  FROM paths p LEFT JOIN first_cto f ON f.name = p.box_code
), per_mac AS (
  SELECT mac, max(stage) AS r FROM st GROUP BY mac
), project AS (
  SELECT 1 AS ok FROM el WHERE endpoint = 'ospmanager/projects' AND json_extract(e, '$.id') IS NOT NULL LIMIT 1
), onus AS (
  SELECT pos, json_extract_string(e, '$.name') AS name,
         coalesce(json_extract(e, '$.latitude')::DOUBLE, 0.0) AS onu_latitude,
         coalesce(json_extract(e, '$.longitude')::DOUBLE, 0.0) AS onu_longitude,
         json_extract(e, '$.ports[0].id')::BIGINT AS output, json_extract_string(e, '$.ports[0].name') AS output_port_name
  FROM el WHERE endpoint = 'ospmanager/projects/7/onus'
), ok AS (
  SELECT o.*, lm.port_id AS input, prt.p_name AS input_port_name, lm.lat AS cto_latitude, lm.lon AS cto_longitude
  FROM onus o JOIN per_mac pm ON pm.mac = o.name AND pm.r = 4
  JOIN last_match lm ON lm.mac = o.name
  JOIN prt ON prt.cto_pos = lm.cto_pos AND prt.sidx = lm.sidx AND prt.pidx = lm.pidx
  WHERE EXISTS (SELECT 1 FROM project)
)
SELECT pos, name, input, output, input_port_name, output_port_name, onu_latitude, onu_longitude, cto_latitude,
       cto_longitude,
       CAST(json_object('id', NULL, 'input', input, 'latitude', 0, 'length', 0, 'longitude', 0, 'name', 'fiber',
                        'order', NULL, 'output', output,
                        'ports', json_array(
                          json_object('connector', false, 'fusion', false, 'id', NULL, 'name', input_port_name,
                                      'portConnected', NULL, 'reservationCode', NULL, 'status', 'AVAILABLE',
                                      'type', 'INPUT', 'networkComponent', NULL),
                          json_object('connector', false, 'fusion', false, 'id', NULL, 'name', output_port_name,
                                      'portConnected', NULL, 'reservationCode', NULL, 'status', 'AVAILABLE',
                                      'type', 'OUTPUT', 'networkComponent', NULL)),
                        'segment', NULL, 'status', 'OK', 'type', 1,
                        'wayPoints', json_array(json_object('latitude', onu_latitude, 'longitude', onu_longitude),
                                                json_object('latitude', cto_latitude, 'longitude', cto_longitude)))
            AS VARCHAR) AS body
FROM ok
