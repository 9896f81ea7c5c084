-- Target terminals per stage reached by the fibre match (regex port test).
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
, paths AS (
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
  SELECT name, min(pos) AS cto_pos FROM ctos WHERE name IS NOT NULL GROUP BY name
), spl AS (
  SELECT c.pos AS cto_pos, json_extract_string(c.e, '$.splitters[' || j || '].name') AS s_name,
         json_extract(c.e, '$.splitters[' || j || '].ports') AS ports
  FROM ctos c, range(0, coalesce(json_array_length(c.e, '$.splitters'), 0)::BIGINT) AS g(j)
), prt AS (
  SELECT cto_pos, s_name, json_extract_string(ports, '$[' || k || '].name') AS p_name
  FROM spl, range(0, coalesce(json_array_length(ports), 0)::BIGINT) AS g(k)
), st AS (
  SELECT p.mac,
         CASE WHEN f.cto_pos IS NULL THEN 1
              WHEN NOT EXISTS (SELECT 1 FROM spl WHERE spl.cto_pos = f.cto_pos AND spl.s_name = p.splitter_code) THEN 2
              WHEN NOT EXISTS (SELECT 1 FROM prt WHERE prt.cto_pos = f.cto_pos AND prt.s_name = p.splitter_code
                               AND regexp_matches(prt.p_name, 'output port ' || p.want || '([^0-9]|$)')) THEN 3
              ELSE 4 END AS stage
  FROM paths p LEFT JOIN first_cto f ON f.name = p.box_code
), per_mac AS (
  SELECT mac, max(stage) AS r FROM st GROUP BY mac
), onus AS (
  SELECT pos, json_extract_string(e, '$.name') AS name FROM el WHERE endpoint = 'ospmanager/projects/7/onus'
)
SELECT CASE coalesce(r, 0) WHEN 0 THEN 'NO_PATH' WHEN 1 THEN 'NO_CTO' WHEN 2 THEN 'NO_SPLITTER'
            WHEN 3 THEN 'NO_PORT' ELSE 'OK' END AS status, count(*) AS terminals
FROM onus LEFT JOIN per_mac ON per_mac.mac = onus.name GROUP BY 1
