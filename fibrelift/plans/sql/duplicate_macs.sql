-- MACs shared by several terminals in any spelling.
SELECT upper(regexp_replace(mac, '[ :\-]', '', 'g')) AS norm_mac, count(*) AS terminals,
       count(DISTINCT mac) AS spellings, min(id_reservation_onu) AS first_terminal,
       upper(regexp_replace(mac, '[ :\-]', '', 'g')) = '000000000000' AS placeholder
FROM reservation_onu WHERE mac IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
