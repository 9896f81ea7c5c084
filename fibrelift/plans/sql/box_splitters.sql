-- Every splitter in a cabinet that feeds an outlet of the box, once per (box, splitter).
WITH cab AS (
  SELECT DISTINCT ns.id_nap, t.id_armarios
  FROM troncales_nap t JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas JOIN nap n ON n.id_nap = ns.id_nap
  WHERE t.id_armarios IS NOT NULL
)
SELECT cab.id_nap, s.id_splitter, s.id_armario, s.codigo AS splitter_code, s.salidas
FROM cab JOIN splitter s ON s.id_armario = cab.id_armarios
