-- Terminals whose whole path (patch, splitter, trunk, box outlet, box) exists.
SELECT r.id_reservation_onu, r.mac, s.codigo AS splitter_code, c.salida AS splitter_outlet, t.codigo AS trunk_code,
       ns.salida AS box_outlet, n.id_nap, n.codigo AS box_code
FROM reservation_onu r
JOIN cross_port c ON c.id_cross_port = r.id_cross_port
JOIN splitter s ON s.id_splitter = c.id_splitter
JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
JOIN nap n ON n.id_nap = ns.id_nap
