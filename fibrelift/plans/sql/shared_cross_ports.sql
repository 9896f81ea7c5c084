-- Patches claimed by more than one terminal.
SELECT r.id_cross_port, count(*) AS terminals, min(r.id_reservation_onu) AS first_terminal,
       max(r.id_reservation_onu) AS last_terminal,
       r.id_cross_port IN (SELECT id_cross_port FROM cross_port WHERE id_cross_port IS NOT NULL) AS known
FROM reservation_onu r WHERE r.id_cross_port > 0 GROUP BY r.id_cross_port HAVING count(*) >= 2
