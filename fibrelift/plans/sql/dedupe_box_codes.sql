-- One box per exact code (NULL codes form one group), fields from the row with the lowest id_nap.
SELECT codigo, id_nap, latitude AS latitude_text, longitude AS longitude_text, comentario, copies
FROM (SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY id_nap) AS rn,
             count(*) OVER (PARTITION BY codigo) AS copies FROM nap)
WHERE rn = 1
