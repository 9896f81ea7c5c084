-- One package payload per internet service in the target, tied to the first management VLAN.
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
, mv AS (
  SELECT json_extract(e, '$.id')::BIGINT AS id FROM el
  WHERE endpoint = 'ispmanager/vlan' AND json_extract_string(e, '$.serviceType') = 'MANAGEMENT'
  ORDER BY pos LIMIT 1
), s AS (
  SELECT pos, json_extract_string(e, '$.name') AS name, json_extract(e, '$.id')::BIGINT AS id FROM el
  WHERE endpoint = 'ispmanager/internet-service'
)
SELECT pos, name, id AS internet_service_id, (SELECT id FROM mv) AS management_vlan_id,
       CAST(json_object('servicesType', ['ROUTER', 'WIFI'], 'category', 'RESIDENTIAL', 'name', name,
                        'internetServiceId', id, 'managementVlanId', (SELECT id FROM mv), 'enabled', 'true') AS VARCHAR) AS body
FROM s WHERE EXISTS (SELECT 1 FROM project)
