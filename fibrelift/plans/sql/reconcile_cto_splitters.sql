-- For boxes on both sides, the splitter names each side says the box has.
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
, src_box AS (
  SELECT codigo AS box_name, id_nap FROM (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY id_nap) AS rn FROM nap)
  WHERE rn = 1 AND codigo IS NOT NULL
), tc AS (
  SELECT name AS box_name, e FROM (SELECT json_extract_string(e, '$.name') AS name, pos, e
                                   FROM el WHERE endpoint = 'ospmanager/projects/7/ctos')
  WHERE name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos) = 1
), both_boxes AS (
  SELECT s.box_name, s.id_nap, t.e FROM src_box s JOIN tc t ON t.box_name = s.box_name
), cab AS (
  SELECT DISTINCT ns.id_nap, t.id_armarios
  FROM troncales_nap t JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas JOIN nap n ON n.id_nap = ns.id_nap
  WHERE t.id_armarios IS NOT NULL
), src AS (
  SELECT b.box_name, s.codigo AS splitter_name, count(*) AS source_splitters
  FROM both_boxes b JOIN cab ON cab.id_nap = b.id_nap JOIN splitter s ON s.id_armario = cab.id_armarios
  WHERE s.codigo IS NOT NULL GROUP BY 1, 2
), tsp AS (
  SELECT b.box_name, j AS idx, json_extract_string(b.e, '$.splitters[' || j || '].name') AS splitter_name,
         coalesce(json_array_length(b.e, '$.splitters[' || j || '].ports'), 0) AS ports
  FROM both_boxes b, range(0, coalesce(json_array_length(b.e, '$.splitters'), 0)::BIGINT) AS g(j)
), tgt AS (
  SELECT box_name, splitter_name, count(*) AS target_splitters, arg_min(ports, idx) AS target_ports
  FROM tsp WHERE splitter_name IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.box_name, t.box_name) AS box_name, coalesce(s.splitter_name, t.splitter_name) AS splitter_name,
       CASE WHEN s.box_name IS NOT NULL AND t.box_name IS NOT NULL THEN 'BOTH' WHEN s.box_name IS NOT NULL
            THEN 'SOURCE_ONLY' ELSE 'TARGET_ONLY' END AS status,
       coalesce(s.source_splitters, 0) AS source_splitters, coalesce(t.target_splitters, 0) AS target_splitters,
       t.target_ports
FROM src s FULL OUTER JOIN tgt t ON s.box_name = t.box_name AND s.splitter_name = t.splitter_name
