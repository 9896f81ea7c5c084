-- Unbroken runs of failed answers per endpoint, and the payloads that nothing has acknowledged.
WITH log AS (
  SELECT fetched_at, method, endpoint, page, request_key, status, body FROM api_responses
  UNION
  SELECT fetched_at, method, endpoint, page, request_key, status, body FROM post_log
), ordered AS (
  SELECT *, status = 0 OR status >= 500 AS failed,
         row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at, status = 0 OR status >= 500 DESC) AS place
  FROM log
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY endpoint, failed ORDER BY place) AS run FROM ordered
), taken AS (
  SELECT DISTINCT endpoint, request_key FROM log
  WHERE method = 'POST' AND status BETWEEN 200 AND 299
    AND CASE WHEN json_valid(body) THEN json_extract_string(body, '$.fingerprint') END IS NULL
), outages AS (
  SELECT r.endpoint, min(r.fetched_at) AS started_at, max(r.place) AS last_place, count(*) AS failures,
         count(DISTINCT CASE WHEN r.method = 'POST' AND t.endpoint IS NULL THEN r.request_key END) AS lost
  FROM runs r LEFT JOIN taken t ON t.endpoint = r.endpoint AND t.request_key = r.request_key
  WHERE r.failed GROUP BY r.endpoint, r.run
)
SELECT o.endpoint, o.started_at, n.fetched_at AS ended_at, o.failures, o.lost
FROM outages o LEFT JOIN ordered n ON n.endpoint = o.endpoint AND n.place = o.last_place + 1
