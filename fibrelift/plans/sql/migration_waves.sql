-- Everything in one order in which it follows what it needs, cut every 2000 places.
WITH boxes AS (
  SELECT id_nap, min(id_nap) OVER (PARTITION BY codigo) AS lead_box FROM nap
), trunks AS (
  SELECT t.id_troncales_nap, t.id_armarios, b.lead_box
  FROM troncales_nap t JOIN nap_salidas s USING (id_nap_salidas) JOIN boxes b USING (id_nap)
), feeds AS (
  SELECT lead_box, id_armarios, count(*) AS outlets FROM trunks WHERE id_armarios IS NOT NULL GROUP BY ALL
), homes AS (
  SELECT lead_box, id_armarios AS home FROM feeds
  QUALIFY row_number() OVER (PARTITION BY lead_box ORDER BY outlets DESC, id_armarios) = 1
), needed AS (
  SELECT id_armarios, home, lead_box FROM feeds JOIN homes USING (lead_box)
  QUALIFY row_number() OVER (PARTITION BY id_armarios ORDER BY home, lead_box) = 1
), cabinets AS (
  SELECT id_armarios FROM troncales_nap UNION SELECT id_armario FROM splitter
), terminals AS (
  SELECT r.id_reservation_onu AS id, t.lead_box FROM reservation_onu r
  LEFT JOIN (cross_port p JOIN trunks t USING (id_troncales_nap)) USING (id_cross_port)
), items AS (
  SELECT 'cabinet' AS kind, 0 AS step, id_armarios AS id, coalesce(home, id_armarios) AS home, lead_box
  FROM cabinets LEFT JOIN needed USING (id_armarios) WHERE id_armarios IS NOT NULL
  UNION ALL SELECT 'box', 1, id_nap, home, lead_box FROM boxes LEFT JOIN homes USING (lead_box)
  UNION ALL SELECT 'terminal', 2, id, home, lead_box FROM terminals LEFT JOIN homes USING (lead_box) WHERE lead_box IS NOT NULL
), placed AS (
  SELECT kind, id, row_number() OVER (ORDER BY home NULLS FIRST, lead_box NULLS FIRST, step, id) - 1 AS place FROM items
)
SELECT kind, id, (place // 2000 + 1)::INTEGER AS wave, place FROM placed
UNION ALL SELECT 'terminal', id, NULL, NULL FROM terminals WHERE lead_box IS NULL
