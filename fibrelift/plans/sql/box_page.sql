-- First page (100 rows) of deduplicated boxes ordered by id_nap, with each row's place.
SELECT id_nap, codigo, rank FROM (
  SELECT id_nap, codigo, row_number() OVER (ORDER BY id_nap) - 1 AS rank
  FROM (SELECT codigo, min(id_nap) AS id_nap FROM nap GROUP BY codigo)
) WHERE rank >= 0 AND rank < 100
