-- Every waiting terminal against every box with a free outlet.
WITH leads AS (
  SELECT p.id_cross_port, p.id_splitter, t.id_nap_salidas FROM cross_port p JOIN troncales_nap t USING (id_troncales_nap)
), free AS (
  SELECT s.id_nap, count(*) AS free_outlets FROM nap_salidas s
  WHERE EXISTS (SELECT 1 FROM leads l WHERE l.id_nap_salidas = s.id_nap_salidas AND l.id_splitter IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM leads l JOIN reservation_onu r USING (id_cross_port) WHERE l.id_nap_salidas = s.id_nap_salidas)
  GROUP BY s.id_nap
), places AS (
  SELECT 'box' AS kind, id_nap AS id, latitude, longitude FROM nap WHERE id_nap IN (SELECT id_nap FROM free)
  UNION ALL SELECT 'terminal', id_reservation_onu, latitude, longitude FROM reservation_onu WHERE coalesce(id_cross_port, 0) <= 0
), usable AS (
  SELECT kind, id, trim(latitude, ' ')::DOUBLE AS lat, trim(longitude, ' ')::DOUBLE AS lon FROM places
  WHERE CASE WHEN regexp_full_match(trim(latitude, ' '), '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(trim(longitude, ' '), '-?[0-9]+(\.[0-9]+)?')
        THEN abs(trim(latitude, ' ')::DOUBLE) <= 90 AND abs(trim(longitude, ' ')::DOUBLE) <= 180
             AND trim(latitude, ' ')::DOUBLE <> 0 AND trim(longitude, ' ')::DOUBLE <> 0 END
), pairs AS (
  SELECT t.id, b.id AS id_nap, 2 * 6371000 * asin(sqrt(pow(sin(radians(b.lat - t.lat) / 2), 2)
         + cos(radians(t.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - t.lon) / 2), 2))) AS distance_m
  FROM usable t, usable b WHERE t.kind = 'terminal' AND b.kind = 'box'
), best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_m, id_nap) = 1
)
SELECT p.id AS id_reservation_onu, b.id_nap, b.distance_m, f.free_outlets
FROM places p LEFT JOIN best b USING (id) LEFT JOIN free f ON f.id_nap = b.id_nap WHERE p.kind = 'terminal'
