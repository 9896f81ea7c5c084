-- Box outlet and street cabinet of each patched terminal.
SELECT r.id_reservation_onu, ns.salida AS saida_nap, cab.armario
FROM reservation_onu r
LEFT JOIN cross_port c ON c.id_cross_port = r.id_cross_port
LEFT JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
LEFT JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
LEFT JOIN (SELECT id_armario, min(armario_descripcion) AS armario FROM splitter WHERE id_armario IS NOT NULL GROUP BY id_armario) cab
  ON cab.id_armario = t.id_armarios
WHERE r.id_cross_port > 0
