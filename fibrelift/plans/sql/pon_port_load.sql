-- Terminals, subscribers and sold bandwidth of each head-end port.
WITH services AS (
  SELECT name, bw_up, bw_down FROM (
    SELECT p.name, p.bw_up, p.bw_down, row_number() OVER (PARTITION BY p.name ORDER BY r.id_reservation_onu, p.vlan) AS place
    FROM reservation_onu r JOIN onu_profile p ON p.id_onu_profile = r.id_onu_profile
    WHERE p.host = 'ppp' AND p.vlan IS NOT NULL)
  WHERE place = 1 AND name IS NOT NULL
), plans AS (
  SELECT id_onu_profile, min(name) AS name FROM onu_profile GROUP BY id_onu_profile
)
SELECT r.id_olt, r."cardPon" AS card_pon, r."portPon" AS port_pon, count(*) AS terminals, count(DISTINCT u.id_usuarios) AS subscribers,
       coalesce(sum(s.bw_down), 0)::BIGINT AS down_kbits, coalesce(sum(s.bw_up), 0)::BIGINT AS up_kbits,
       count(*) FILTER (WHERE s.bw_down IS NULL OR s.bw_up IS NULL) AS unrated
FROM reservation_onu r
LEFT JOIN usuarios u ON u.id_usuarios = r.id_usuarios
LEFT JOIN plans p ON p.id_onu_profile = r.id_onu_profile
LEFT JOIN services s ON s.name = p.name
GROUP BY ALL
