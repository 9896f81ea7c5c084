-- Generated ports of the splitters of every deduplicated box.
WITH boxes AS (SELECT min(id_nap) AS id_nap FROM nap GROUP BY codigo),
cab AS (
  SELECT DISTINCT ns.id_nap, t.id_armarios
  FROM troncales_nap t JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas JOIN nap n ON n.id_nap = ns.id_nap
  WHERE t.id_armarios IS NOT NULL
),
sp AS (
  SELECT cab.id_nap, s.id_splitter, s.salidas FROM cab JOIN splitter s ON s.id_armario = cab.id_armarios
  WHERE cab.id_nap IN (SELECT id_nap FROM boxes)
)
SELECT id_nap, id_splitter, CAST(i AS INTEGER) AS port_index,
       CASE WHEN i = 0 THEN 'input 0' ELSE 'output ' || i END AS port_name,
       CASE WHEN i = 0 THEN 'INPUT' ELSE 'OUTPUT' END AS port_type,
       'SPLITTER_1X' || coalesce(CAST(salidas AS VARCHAR), '2') AS splitter_type,
       CASE WHEN salidas = 2 THEN 'BALANCING_50x50' END AS balancing
FROM sp, range(0, greatest(coalesce(salidas, 0), 0) + 1) AS g(i)
