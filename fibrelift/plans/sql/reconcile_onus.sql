-- Source terminal MACs against target terminal names, with format-only near matches.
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
, src AS (
  SELECT mac, count(*) AS n FROM reservation_onu WHERE mac IS NOT NULL GROUP BY mac
), tgt AS (
  SELECT json_extract_string(e, '$.name') AS mac, count(*) AS n FROM el
  WHERE endpoint = 'ospmanager/projects/7/onus' AND json_extract_string(e, '$.name') IS NOT NULL GROUP BY 1
), j AS (
  SELECT coalesce(s.mac, t.mac) AS mac, s.mac IS NOT NULL AS in_s, t.mac IS NOT NULL AS in_t,
         coalesce(s.n, 0) AS source_terminals, coalesce(t.n, 0) AS target_records
  FROM src s FULL OUTER JOIN tgt t ON s.mac = t.mac
), forms AS (
  SELECT upper(regexp_replace(mac, '[ :\-]', '', 'g')) AS f, bool_or(in_s) AS fs, bool_or(in_t) AS ft FROM j GROUP BY 1
)
SELECT j.mac, CASE WHEN in_s AND in_t THEN 'BOTH' WHEN in_s THEN 'SOURCE_ONLY' ELSE 'TARGET_ONLY' END AS status,
       source_terminals, target_records,
       CASE WHEN in_s AND in_t THEN false WHEN in_s THEN ft ELSE fs END AS near_match,
       forms.f = '000000000000' AS placeholder
FROM j JOIN forms ON forms.f = upper(regexp_replace(j.mac, '[ :\-]', '', 'g'))
