-- Terminals whose own model differs from their profile's model (NULL-safe).
SELECT r.id_reservation_onu, r.onu_type_name AS own_model, p.profile_model
FROM reservation_onu r
LEFT JOIN (SELECT id_onu_profile, min(type_name) AS profile_model FROM onu_profile GROUP BY id_onu_profile) p
  ON p.id_onu_profile = r.id_onu_profile
WHERE r.onu_type_name IS DISTINCT FROM p.profile_model
