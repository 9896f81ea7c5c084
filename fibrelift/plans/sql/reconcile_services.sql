-- Services the source implies against those in the target, with router or bridge mode.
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
, project AS (
  SELECT 1 AS ok FROM el WHERE endpoint = 'ospmanager/projects' AND json_extract(e, '$.id') IS NOT NULL LIMIT 1
), first_terminal AS (
  SELECT id_onu_profile, min(id_reservation_onu) AS id_reservation_onu FROM reservation_onu
  WHERE id_onu_profile IS NOT NULL GROUP BY id_onu_profile
), cand AS (
  SELECT b.name, f.id_reservation_onu, b.vlan FROM first_terminal f
  JOIN onu_profile b ON b.id_onu_profile = f.id_onu_profile WHERE b.host = 'ppp' AND b.vlan IS NOT NULL
), one AS (
  SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY name ORDER BY id_reservation_onu, vlan) = 1
), src AS (
  SELECT one.name, coalesce(u.pppoe_enable = 1, false) AS source_router
  FROM one LEFT JOIN reservation_onu r ON r.id_reservation_onu = one.id_reservation_onu
  LEFT JOIN usuarios u ON u.id_usuarios = r.id_usuarios
  WHERE EXISTS (SELECT 1 FROM project)
), tgt AS (
  SELECT name, id AS target_id, NOT bridge AS target_router FROM (
    SELECT json_extract_string(e, '$.name') AS name, json_extract(e, '$.id')::BIGINT AS id,
           json_extract(e, '$.bridgeService.enabled')::BOOLEAN AS bridge, pos
    FROM el WHERE endpoint = 'ispmanager/internet-service')
  WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos) = 1
)
SELECT coalesce(s.name, t.name) AS name,
       CASE WHEN s.name IS NOT NULL AND t.name IS NOT NULL THEN 'BOTH' WHEN s.name IS NOT NULL THEN 'SOURCE_ONLY'
            ELSE 'TARGET_ONLY' END AS status,
       t.target_id, s.source_router, t.target_router,
       CASE WHEN s.source_router IS NOT NULL AND t.target_router IS NOT NULL
            THEN s.source_router = t.target_router END AS mode_agrees
FROM src s FULL OUTER JOIN tgt t ON s.name = t.name
