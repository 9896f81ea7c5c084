-- Codes that collide once edge spaces and case are ignored.
SELECT upper(trim(codigo, ' ')) AS norm_code, count(*) AS boxes, count(DISTINCT codigo) AS spellings,
       min(id_nap) AS first_id_nap
FROM nap WHERE codigo IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
