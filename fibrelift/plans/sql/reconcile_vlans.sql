-- The VLANs the source would create against the target's, by VID.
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
, one AS (
  SELECT * FROM vlan QUALIFY row_number() OVER (PARTITION BY id_lan2lan
    ORDER BY id_olt IS NULL, id_olt, nombre ASC NULLS FIRST, vlan ASC NULLS FIRST) = 1
), built AS (
  SELECT id_lan2lan, vlan AS vid,
         CASE WHEN upper(nombre) = 'GESTION' THEN 'MANAGEMENT' WHEN upper(nombre) = 'VOIP' THEN 'TELEPHONY'
              WHEN contains(upper(nombre), 'INTERNET') THEN 'INTERNET' ELSE 'DATA' END AS service_type
  FROM one WHERE vlan IS NOT NULL
    AND EXISTS (SELECT 1 FROM el WHERE endpoint = 'ospmanager/projects' AND json_extract(e, '$.id') IS NOT NULL)
), src AS (
  SELECT vid, count(*) AS source_vlans, arg_min(service_type, id_lan2lan) AS source_service_type FROM built GROUP BY vid
), tv AS (
  SELECT pos, json_extract(e, '$.vid')::INTEGER AS vid, json_extract(e, '$.id')::BIGINT AS id,
         json_extract_string(e, '$.serviceType') AS st
  FROM el WHERE endpoint = 'ispmanager/vlan'
), tgt AS (
  SELECT vid, count(*) AS target_vlans, arg_min(id, pos) AS target_id, arg_min(st, pos) AS target_service_type
  FROM tv WHERE vid IS NOT NULL GROUP BY vid
)
SELECT coalesce(s.vid, t.vid) AS vid,
       CASE WHEN s.vid IS NOT NULL AND t.vid IS NOT NULL THEN 'BOTH' WHEN s.vid IS NOT NULL THEN 'SOURCE_ONLY'
            ELSE 'TARGET_ONLY' END AS status,
       coalesce(s.source_vlans, 0) AS source_vlans, s.source_service_type, coalesce(t.target_vlans, 0) AS target_vlans,
       t.target_id, t.target_service_type,
       CASE WHEN s.vid IS NOT NULL AND t.vid IS NOT NULL
            THEN s.source_service_type IS NOT DISTINCT FROM t.target_service_type END AS type_agrees
FROM src s FULL OUTER JOIN tgt t ON s.vid = t.vid
