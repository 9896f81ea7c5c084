-- Coordinates that reach the target as 0 or truncated.
WITH c AS (
  SELECT 'nap' AS source, id_nap AS id, 'latitude' AS coordinate, latitude AS raw FROM nap
  UNION ALL SELECT 'nap', id_nap, 'longitude', longitude FROM nap
  UNION ALL SELECT 'reservation_onu', id_reservation_onu, 'latitude', latitude FROM reservation_onu
  UNION ALL SELECT 'reservation_onu', id_reservation_onu, 'longitude', longitude FROM reservation_onu
), k AS (
  SELECT *, coalesce(regexp_full_match(trim(raw, ' '), '-?[0-9]+(\.[0-9]+)?'), false) AS clean FROM c
)
SELECT source, id, coordinate, raw,
       CASE WHEN raw IS NULL OR trim(raw, ' ') = '' THEN 'MISSING'
            WHEN clean AND TRY_CAST(trim(raw, ' ') AS DOUBLE) = 0 THEN 'ZERO' ELSE 'UNPARSABLE' END AS issue,
       coalesce(TRY_CAST(regexp_extract(raw, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) AS sent
FROM k
WHERE raw IS NULL OR trim(raw, ' ') = '' OR NOT clean OR TRY_CAST(trim(raw, ' ') AS DOUBLE) = 0
