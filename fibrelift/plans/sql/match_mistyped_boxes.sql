-- All pairs of boxes that only one side knows, kept if one edit turns one plain code into the other.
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
  SELECT codigo AS name, id_nap, coalesce(TRY_CAST(regexp_extract(latitude, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) AS s_lat, coalesce(TRY_CAST(regexp_extract(longitude, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) AS s_lon
  FROM (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY id_nap) AS rn FROM nap) WHERE rn = 1 AND codigo IS NOT NULL
), tc AS (
  SELECT pos, json_extract_string(e, '$.name') AS name, json_extract(e, '$.id')::BIGINT AS id,
         json_extract(e, '$.latitude')::DOUBLE AS lat, json_extract(e, '$.longitude')::DOUBLE AS lon
  FROM el WHERE endpoint = 'ospmanager/projects/7/ctos'
), tgt AS (
  SELECT name, arg_min(id, pos) AS cto_id, arg_min(lat, pos) AS t_lat, arg_min(lon, pos) AS t_lon, count(*) AS copies
  FROM tc WHERE name IS NOT NULL GROUP BY name
), j AS (
  SELECT coalesce(s.name, t.name) AS name, s.name IS NOT NULL AS in_s, t.name IS NOT NULL AS in_t, s.id_nap,
         t.cto_id, coalesce(t.copies, 0) AS target_copies, s.s_lat, s.s_lon, t.t_lat, t.t_lon
  FROM src s FULL OUTER JOIN tgt t ON s.name = t.name
), one AS (
  SELECT *, upper(regexp_replace(name, '[^\p{L}\p{Nd}]', '', 'g')) AS form FROM j WHERE in_s <> in_t
)
SELECT t.name AS target_name, s.name AS source_name, levenshtein(t.form, s.form) AS edits, t.cto_id, s.id_nap,
       t.t_lat - s.s_lat AS lat_diff, t.t_lon - s.s_lon AS lon_diff
FROM one t, one s
WHERE t.in_t AND s.in_s AND t.form <> '' AND s.form <> '' AND levenshtein(t.form, s.form) <= 1
