-- One contact row per subscriber.
SELECT id_usuarios, nombre AS nome, apellido AS sobrenome, email, telefono AS numero_telefone, ciudad AS cidade,
       direccion AS endereco, '' AS status
FROM usuarios
