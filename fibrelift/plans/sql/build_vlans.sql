-- One cleaned and classified VLAN payload per VLAN id.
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
)
, one AS (
  SELECT * FROM vlan QUALIFY row_number() OVER (PARTITION BY id_lan2lan
    ORDER BY id_olt IS NULL, id_olt, nombre ASC NULLS FIRST, vlan ASC NULLS FIRST) = 1
), v AS (
  SELECT id_lan2lan, regexp_replace(coalesce(nombre, ''), '[0-9 @.;\-"]', '', 'g') AS name, vlan AS vid, id_olt AS cos,
         CASE WHEN upper(nombre) = 'GESTION' THEN 'MANAGEMENT' WHEN upper(nombre) = 'VOIP' THEN 'TELEPHONY'
              WHEN contains(upper(nombre), 'INTERNET') THEN 'INTERNET' ELSE 'DATA' END AS service_type
  FROM one
)
SELECT id_lan2lan, name, vid, cos, service_type,
       CAST(json_object('name', name, 'vid', vid, 'cos', cos, 'serviceType', service_type, 'remarks', '') AS VARCHAR) AS body
FROM v WHERE EXISTS (SELECT 1 FROM project)
