-- Head-end registrations answered with a fingerprint challenge, resent with it filled in.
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
), a AS (
  SELECT request_key, body FROM api_responses
  WHERE method = 'POST' AND endpoint = 'ispmanager/olt' AND request_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, coalesce(body, '') DESC, status DESC) = 1
), ch AS (
  SELECT request_key, json_extract_string(body, '$.fingerprint') AS fp FROM a
  WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' AND json_type(body, '$.fingerprint') = 'VARCHAR'
)
SELECT o.id_olt, o.name AS description, ch.fp AS fingerprint,
       CAST(json_object('description', o.name, 'ipAddress', o.ip, 'location', '',
                        'snmpV2Parameters', json_object('community', coalesce(o.comunidad_write, 'private')),
                        'snmpV3Parameters', NULL,
                        'sshParameters', json_object('fingerprint', ch.fp, 'password', o.password,
                                                     'privilegedModePassword', o.enable_password, 'user', o.username))
            AS VARCHAR) AS body
FROM olt o JOIN ch ON ch.request_key = o.name WHERE EXISTS (SELECT 1 FROM project)
