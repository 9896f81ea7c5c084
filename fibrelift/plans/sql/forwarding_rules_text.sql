-- Port-forward rules per terminal, folded in order of external port (NULLs first), then text.
WITH rules AS (
  SELECT id_reservation_onu, external_port_from,
         'IP ' || coalesce(target_ip, '') || ' - MASK ' || coalesce(target_netmask, '') ||
         ' - FROM ' || coalesce(CAST(external_port_from AS VARCHAR), '') || ':' || coalesce(CAST(external_port_to AS VARCHAR), '') ||
         ' - TO ' || coalesce(CAST(internal_port_from AS VARCHAR), '') || ':' || coalesce(CAST(internal_port_to AS VARCHAR), '') ||
         ' - PROTOCOL ' || coalesce(protocol, '') || ' | ' AS t
  FROM forwarding_configuration
), folded AS (
  SELECT id_reservation_onu, count(*) AS rule_count,
         string_agg(t, '' ORDER BY external_port_from ASC NULLS FIRST, t) AS rules_text
  FROM rules GROUP BY id_reservation_onu
)
SELECT r.id_reservation_onu, coalesce(f.rule_count, 0) AS rule_count, coalesce(f.rules_text, '') AS rules_text
FROM reservation_onu r LEFT JOIN folded f ON f.id_reservation_onu = r.id_reservation_onu
