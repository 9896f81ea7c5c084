-- Box outlets whose number is missing, invalid or repeated within the box.
SELECT id_nap, salida,
       CASE WHEN salida IS NULL THEN 'MISSING' WHEN salida < 1 THEN 'INVALID' ELSE 'REPEATED' END AS issue,
       count(*) AS outlet_rows, min(id_nap_salidas) AS first_outlet
FROM nap_salidas GROUP BY id_nap, salida
HAVING salida IS NULL OR salida < 1 OR count(*) >= 2
