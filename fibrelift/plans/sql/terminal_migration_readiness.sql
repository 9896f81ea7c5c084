-- Per terminal: box in target, model in catalog, fibre status of its target record, activation ids.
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
  SELECT p.mac, p.id_reservation_onu FROM paths p JOIN first_cto f ON f.name = p.box_code
  JOIN prt ON prt.cto_pos = f.cto_pos AND prt.s_name = p.splitter_code
   AND regexp_matches(prt.p_name, 'output port ' || p.want || '([^0-9]|$)')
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
), cw AS (
  SELECT * FROM (VALUES ('HOGAR 100M/10M', '192.0.2.10', 'HOGAR 100M/10M OLT-NORTE', 'HOGAR 100M/10M OLT-NORTE TEL'))
    AS v(plan_name, olt_ip, data_package, voice_package)
), base AS (
  SELECT r.id_reservation_onu, r.id_usuarios, r.wifi_ssid, u.pppoe_username, u.pppoe_password, p.plan, o.ip AS olt_ip,
         coalesce(r.tel_number1 NOT IN ('', '0'), false) OR coalesce(r.tel_number2 NOT IN ('', '0'), false) AS telephony
  FROM reservation_onu r
  JOIN usuarios u ON u.id_usuarios = r.id_usuarios
  LEFT JOIN (SELECT id_onu_profile, min(name) AS plan FROM onu_profile GROUP BY id_onu_profile) p
    ON p.id_onu_profile = r.id_onu_profile
  LEFT JOIN olt o ON o.id_olt = r.id_olt
), pk AS (
  SELECT b.*, CASE WHEN cw.plan_name IS NULL THEN b.plan WHEN b.telephony THEN cw.voice_package
                   ELSE cw.data_package END AS package_name
  FROM base b LEFT JOIN cw ON cw.plan_name = b.plan AND cw.olt_ip = b.olt_ip
), t_olt AS (
  SELECT ip, id FROM (SELECT json_extract_string(e, '$.ipAddress') AS ip, json_extract(e, '$.id')::BIGINT AS id, pos
                      FROM el WHERE endpoint = 'ispmanager/olt')
  WHERE ip IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ip ORDER BY pos) = 1
), t_pkg AS (
  SELECT name, id, sid FROM (SELECT json_extract_string(e, '$.name') AS name, json_extract(e, '$.id')::BIGINT AS id,
                                    json_extract(e, '$.internetServiceId')::BIGINT AS sid, pos
                             FROM el WHERE endpoint = 'ispmanager/servicepackage')
  WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos) = 1
), t_svc AS (
  SELECT id, bridge FROM (SELECT json_extract(e, '$.id')::BIGINT AS id,
                                 json_extract(e, '$.bridgeService.enabled')::BOOLEAN AS bridge, pos
                          FROM el WHERE endpoint = 'ispmanager/internet-service')
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
), act AS (
  SELECT pk.id_reservation_onu FROM pk JOIN t_olt ON t_olt.ip = pk.olt_ip JOIN t_pkg ON t_pkg.name = pk.package_name
  WHERE EXISTS (SELECT 1 FROM project)
), box AS (
  SELECT r.id_reservation_onu, n.codigo AS box_code
  FROM reservation_onu r
  JOIN cross_port c ON c.id_cross_port = r.id_cross_port
  JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
  JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
  JOIN nap n ON n.id_nap = ns.id_nap
), onu_names AS (
  SELECT DISTINCT json_extract_string(e, '$.name') AS name FROM el WHERE endpoint = 'ospmanager/projects/7/onus'
), models AS (
  SELECT DISTINCT json_extract_string(e, '$.model') AS model FROM el WHERE endpoint = 'ospmanager/onu-types'
), flags AS (
  SELECT r.id_reservation_onu, b.box_code, r.mac,
         coalesce(b.box_code IN (SELECT name FROM ctos WHERE name IS NOT NULL), false) AS box_in_target,
         coalesce(r.onu_type_name IN (SELECT model FROM models WHERE model IS NOT NULL), false) AS model_in_catalog,
         coalesce(r.mac IN (SELECT name FROM onu_names WHERE name IS NOT NULL), false) AS in_target,
         r.id_reservation_onu IN (SELECT id_reservation_onu FROM act) AS activation_ready
  FROM reservation_onu r LEFT JOIN box b ON b.id_reservation_onu = r.id_reservation_onu
)
SELECT f.id_reservation_onu, f.box_code, f.box_in_target, f.model_in_catalog, f.in_target,
       CASE WHEN f.in_target THEN CASE coalesce(pm.r, 0) WHEN 0 THEN 'NO_PATH' WHEN 1 THEN 'NO_CTO'
            WHEN 2 THEN 'NO_SPLITTER' WHEN 3 THEN 'NO_PORT' ELSE 'OK' END END AS fiber_status,
       f.activation_ready,
       f.box_in_target AND f.model_in_catalog AND coalesce(f.in_target AND pm.r = 4, false) AND f.activation_ready AS ready
FROM flags f LEFT JOIN per_mac pm ON pm.mac = f.mac
