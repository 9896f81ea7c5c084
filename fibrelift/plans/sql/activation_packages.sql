-- Package per subscriber terminal after the default crosswalk.
WITH cw AS (
  SELECT * FROM (VALUES ('HOGAR 100M/10M', '192.0.2.10', 'HOGAR 100M/10M OLT-NORTE', 'HOGAR 100M/10M OLT-NORTE TEL'))
    AS v(plan_name, olt_ip, data_package, voice_package)
), t AS (
  SELECT r.id_reservation_onu, p.plan, o.ip AS olt_ip,
         coalesce(r.tel_number1 NOT IN ('', '0'), false) OR coalesce(r.tel_number2 NOT IN ('', '0'), false) AS telephony
  FROM reservation_onu r
  LEFT JOIN (SELECT id_onu_profile, min(name) AS plan FROM onu_profile GROUP BY id_onu_profile) p
    ON p.id_onu_profile = r.id_onu_profile
  LEFT JOIN olt o ON o.id_olt = r.id_olt
  WHERE r.id_usuarios IN (SELECT id_usuarios FROM usuarios)
)
SELECT t.id_reservation_onu, t.plan, t.olt_ip, t.telephony,
       CASE WHEN cw.plan_name IS NULL THEN t.plan WHEN t.telephony THEN cw.voice_package ELSE cw.data_package END
         AS package_name
FROM t LEFT JOIN cw ON cw.plan_name = t.plan AND cw.olt_ip = t.olt_ip
