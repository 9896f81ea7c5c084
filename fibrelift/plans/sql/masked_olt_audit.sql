-- Head-ends with their latest registration answer, secrets masked.
WITH a AS (
  SELECT request_key, status, body FROM api_responses
  WHERE method = 'POST' AND endpoint = 'ispmanager/olt' AND request_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, coalesce(body, '') DESC, status DESC) = 1
)
SELECT o.id_olt, o.name, o.ip, o.username, o.latitude, o.longitude,
       CASE WHEN o.password IS NULL OR o.password = '' THEN o.password ELSE '***' END AS password_mask,
       CASE WHEN o.enable_password IS NULL OR o.enable_password = '' THEN o.enable_password ELSE '***' END AS enable_mask,
       CASE WHEN o.comunidad_read IS NULL OR o.comunidad_read = '' THEN o.comunidad_read ELSE '***' END AS read_community_mask,
       CASE WHEN o.comunidad_write IS NULL OR o.comunidad_write = '' THEN o.comunidad_write ELSE '***' END AS write_community_mask,
       a.status AS answer_status,
       CASE WHEN a.request_key IS NULL THEN NULL
            ELSE coalesce(json_valid(a.body) AND json_type(a.body) = 'OBJECT'
                          AND json_type(a.body, '$.fingerprint') IS NOT NULL
                          AND json_type(a.body, '$.fingerprint') <> 'NULL', false) END AS challenged
FROM olt o LEFT JOIN a ON a.request_key = o.name
