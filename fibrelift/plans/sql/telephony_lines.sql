-- The line each terminal with telephony is provisioned with, against the NULL-only fallback.
WITH t AS (
  SELECT id_reservation_onu,
         coalesce(tel_number1 NOT IN ('', '0'), false) AS l1, coalesce(tel_number2 NOT IN ('', '0'), false) AS l2,
         tel_number1, tel_number2, tel_pwd1, tel_pwd2
  FROM reservation_onu
)
SELECT id_reservation_onu,
       CASE WHEN l1 THEN tel_number1 ELSE tel_number2 END AS tel_number,
       CASE WHEN l1 THEN tel_pwd1 ELSE tel_pwd2 END AS tel_password,
       coalesce(tel_number1, tel_number2) AS legacy_number, coalesce(tel_pwd1, tel_pwd2) AS legacy_password,
       (CASE WHEN l1 THEN tel_number1 ELSE tel_number2 END) IS DISTINCT FROM coalesce(tel_number1, tel_number2)
       OR (CASE WHEN l1 THEN tel_pwd1 ELSE tel_pwd2 END) IS DISTINCT FROM coalesce(tel_pwd1, tel_pwd2) AS differs
FROM t WHERE l1 OR l2
