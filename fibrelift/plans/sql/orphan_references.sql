-- Per foreign key: child rows, rows without a key and rows pointing at nothing.
WITH refs AS (
  SELECT 'reservation_onu.id_usuarios' AS child, 'usuarios.id_usuarios' AS parent, r.id_usuarios AS k,
         r.id_usuarios IN (SELECT id_usuarios FROM usuarios WHERE id_usuarios IS NOT NULL) AS found FROM reservation_onu r
  UNION ALL SELECT 'reservation_onu.id_cross_port', 'cross_port.id_cross_port', id_cross_port,
         id_cross_port IN (SELECT id_cross_port FROM cross_port WHERE id_cross_port IS NOT NULL) FROM reservation_onu
  UNION ALL SELECT 'reservation_onu.id_olt', 'olt.id_olt', id_olt,
         id_olt IN (SELECT id_olt FROM olt WHERE id_olt IS NOT NULL) FROM reservation_onu
  UNION ALL SELECT 'reservation_onu.id_onu_profile', 'onu_profile.id_onu_profile', id_onu_profile,
         id_onu_profile IN (SELECT id_onu_profile FROM onu_profile WHERE id_onu_profile IS NOT NULL) FROM reservation_onu
  UNION ALL SELECT 'cross_port.id_troncales_nap', 'troncales_nap.id_troncales_nap', id_troncales_nap,
         id_troncales_nap IN (SELECT id_troncales_nap FROM troncales_nap WHERE id_troncales_nap IS NOT NULL) FROM cross_port
  UNION ALL SELECT 'cross_port.id_splitter', 'splitter.id_splitter', id_splitter,
         id_splitter IN (SELECT id_splitter FROM splitter WHERE id_splitter IS NOT NULL) FROM cross_port
  UNION ALL SELECT 'troncales_nap.id_nap_salidas', 'nap_salidas.id_nap_salidas', id_nap_salidas,
         id_nap_salidas IN (SELECT id_nap_salidas FROM nap_salidas WHERE id_nap_salidas IS NOT NULL) FROM troncales_nap
  UNION ALL SELECT 'nap_salidas.id_nap', 'nap.id_nap', id_nap,
         id_nap IN (SELECT id_nap FROM nap WHERE id_nap IS NOT NULL) FROM nap_salidas
  UNION ALL SELECT 'forwarding_configuration.id_reservation_onu', 'reservation_onu.id_reservation_onu', id_reservation_onu,
         id_reservation_onu IN (SELECT id_reservation_onu FROM reservation_onu WHERE id_reservation_onu IS NOT NULL)
         FROM forwarding_configuration
  UNION ALL SELECT 'vlan.id_olt', 'olt.id_olt', id_olt, id_olt IN (SELECT id_olt FROM olt WHERE id_olt IS NOT NULL) FROM vlan
)
SELECT child, parent, count(*) AS child_rows,
       sum(CASE WHEN k IS NULL OR k <= 0 THEN 1 ELSE 0 END) AS absent,
       sum(CASE WHEN k > 0 AND NOT found THEN 1 ELSE 0 END) AS orphans
FROM refs GROUP BY child, parent
