-- The subscriber configuration report, one row per subscriber terminal.
WITH prof AS (
  SELECT id_onu_profile, min(name) AS profile_name, min(type_name) AS profile_model FROM onu_profile GROUP BY id_onu_profile
), loc AS (
  SELECT r.id_reservation_onu, ns.salida AS saida_nap, cab.armario
  FROM reservation_onu r
  LEFT JOIN cross_port c ON c.id_cross_port = r.id_cross_port
  LEFT JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
  LEFT JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
  LEFT JOIN (SELECT id_armario, min(armario_descripcion) AS armario FROM splitter WHERE id_armario IS NOT NULL
             GROUP BY id_armario) cab ON cab.id_armario = t.id_armarios
  WHERE r.id_cross_port > 0
), rules AS (
  SELECT id_reservation_onu, external_port_from,
         'IP ' || coalesce(target_ip, '') || ' - MASK ' || coalesce(target_netmask, '') ||
         ' - FROM ' || coalesce(CAST(external_port_from AS VARCHAR), '') || ':' || coalesce(CAST(external_port_to AS VARCHAR), '') ||
         ' - TO ' || coalesce(CAST(internal_port_from AS VARCHAR), '') || ':' || coalesce(CAST(internal_port_to AS VARCHAR), '') ||
         ' - PROTOCOL ' || coalesce(protocol, '') || ' | ' AS t
  FROM forwarding_configuration
), fw AS (
  SELECT id_reservation_onu, string_agg(t, '' ORDER BY external_port_from ASC NULLS FIRST, t) AS rules_text
  FROM rules GROUP BY id_reservation_onu
), subs AS (
  SELECT r.id_reservation_onu AS onu_id, p.profile_model AS model, r.mac, o.ip AS olt_ip, o.name AS olt_name,
         r.cardPon AS card_pon, r.portPon AS port_pon, u.nombre, u.apellido, u.direccion, loc.saida_nap, loc.armario,
         u.n_cliente, p.profile_name AS perfil, u.pppoe_username AS pppoe_user, u.pppoe_password, r.wifi_ssid,
         r.wifi_password, r.dmz_ipaddr AS dmz_ip, coalesce(fw.rules_text, '') AS forwarding,
         'IP: ' || coalesce(r.lan_local_ip, '') || ' - MASK: ' || coalesce(r.lan_subnetmask, '') || ' - START: ' ||
         coalesce(r.lan_dhcp_start, '') || ' - END: ' || coalesce(r.lan_dhcp_end, '') AS lan,
         r.tel_number1, r.tel_pwd1 AS tel_password1, r.tel_number2, r.tel_pwd2 AS tel_password2
  FROM reservation_onu r
  JOIN usuarios u ON u.id_usuarios = r.id_usuarios
  LEFT JOIN prof p ON p.id_onu_profile = r.id_onu_profile
  LEFT JOIN olt o ON o.id_olt = r.id_olt
  LEFT JOIN loc ON loc.id_reservation_onu = r.id_reservation_onu
  LEFT JOIN fw ON fw.id_reservation_onu = r.id_reservation_onu
)
SELECT * FROM subs
