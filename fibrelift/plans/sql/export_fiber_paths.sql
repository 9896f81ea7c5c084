-- Every terminal with its owner and physical path; broken links leave NULLs.
SELECT r.id_reservation_onu,
       'NOME:' || u.nombre || ' | APELIDO:' || u.apellido || ' | ENDERECO:' || u.direccion || ' | CLIENTE:' || u.n_cliente AS usuario,
       n.codigo AS nap, ns.salida AS saida_nap, s.codigo AS splitter, s.salidas AS splitter_portas,
       s.codigo_troncal_nap AS troncal_nap_spliter, c.salida AS saida_splitter, t.codigo AS troncal_nap, r.mac AS onu_mac
FROM reservation_onu r
LEFT JOIN usuarios u ON u.id_usuarios = r.id_usuarios
LEFT JOIN cross_port c ON c.id_cross_port = r.id_cross_port
LEFT JOIN splitter s ON s.id_splitter = c.id_splitter
LEFT JOIN troncales_nap t ON t.id_troncales_nap = c.id_troncales_nap
LEFT JOIN nap_salidas ns ON ns.id_nap_salidas = t.id_nap_salidas
LEFT JOIN nap n ON n.id_nap = ns.id_nap
