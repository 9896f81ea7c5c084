-- Router-mode activations lacking PPPoE credentials or a Wi-Fi name.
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
  SELECT pk.*, t_olt.id AS olt_id, t_pkg.id AS service_package_id, NOT coalesce(t_svc.bridge, false) AS router_mode
  FROM pk LEFT JOIN t_olt ON t_olt.ip = pk.olt_ip LEFT JOIN t_pkg ON t_pkg.name = pk.package_name
  LEFT JOIN t_svc ON t_svc.id = t_pkg.sid
  WHERE EXISTS (SELECT 1 FROM project)
)
SELECT id_reservation_onu, package_name,
       pppoe_username IS NULL OR pppoe_username = '' OR pppoe_password IS NULL OR pppoe_password = '' AS missing_pppoe,
       wifi_ssid IS NULL OR wifi_ssid = '' AS missing_ssid
FROM act
WHERE router_mode AND (pppoe_username IS NULL OR pppoe_username = '' OR pppoe_password IS NULL OR pppoe_password = ''
                       OR wifi_ssid IS NULL OR wifi_ssid = '')
