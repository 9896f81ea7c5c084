-- Head-end registration payloads, one per head-end row, when the target has a project.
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
SELECT id_olt, name AS description, ip AS ip_address, coalesce(comunidad_write, 'private') AS community,
       username AS ssh_user, password AS ssh_password, enable_password AS privileged_password,
       CAST(json_object('description', name, 'ipAddress', ip, 'location', '',
                        'snmpV2Parameters', json_object('community', coalesce(comunidad_write, 'private')),
                        'snmpV3Parameters', NULL,
                        'sshParameters', json_object('fingerprint', NULL, 'password', password,
                                                     'privilegedModePassword', enable_password, 'user', username))
            AS VARCHAR) AS body
FROM olt WHERE EXISTS (SELECT 1 FROM project)
