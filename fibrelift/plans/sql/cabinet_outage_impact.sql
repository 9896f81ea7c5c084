-- What goes down with each street cabinet.
WITH feeds AS (
  SELECT DISTINCT t.id_armarios AS c, n.id_nap FROM troncales_nap t
  JOIN nap_salidas s USING (id_nap_salidas) JOIN nap n ON n.id_nap = s.id_nap WHERE t.id_armarios IS NOT NULL
), boxes AS (
  SELECT c, count(*) AS boxes,
         count(*) FILTER (NOT EXISTS (SELECT 1 FROM feeds o WHERE o.id_nap = f.id_nap AND o.c <> f.c)) AS dark
  FROM feeds f GROUP BY c
), behind AS (
  SELECT t.id_armarios AS c, count(*) AS terminals, count(DISTINCT u.id_usuarios) AS subscribers,
         count(*) FILTER (coalesce(r.tel_number1, '') NOT IN ('', '0') OR coalesce(r.tel_number2, '') NOT IN ('', '0')) AS phones
  FROM reservation_onu r JOIN cross_port p USING (id_cross_port) JOIN troncales_nap t USING (id_troncales_nap)
  LEFT JOIN usuarios u ON u.id_usuarios = r.id_usuarios WHERE t.id_armarios IS NOT NULL GROUP BY 1
)
SELECT k.c AS id_armario, coalesce(boxes, 0) AS boxes, coalesce(dark, 0) AS dark_boxes, coalesce(terminals, 0) AS terminals,
       coalesce(subscribers, 0) AS subscribers, coalesce(phones, 0) AS phone_terminals
FROM (SELECT DISTINCT id_armarios AS c FROM troncales_nap WHERE id_armarios IS NOT NULL) k
LEFT JOIN boxes b ON b.c = k.c LEFT JOIN behind h ON h.c = k.c
