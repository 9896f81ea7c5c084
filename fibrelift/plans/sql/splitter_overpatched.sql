-- Patches on an outlet the splitter does not have.
SELECT c.id_cross_port, c.id_splitter, c.salida, s.salidas
FROM cross_port c JOIN splitter s ON s.id_splitter = c.id_splitter
WHERE c.salida IS NULL OR c.salida < 1 OR s.salidas IS NULL OR s.salidas < 1 OR c.salida > s.salidas
