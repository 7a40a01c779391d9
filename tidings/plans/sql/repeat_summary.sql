WITH RECURSIVE {questions},
o AS (
  SELECT request_id, ts, keyword, coalesce(keyword, '') AS k,
         row_number() OVER (PARTITION BY coalesce(keyword, '') ORDER BY ts, request_id) AS rn
  FROM valid
),
chain(k, rn, ts) AS (
  SELECT k, rn, ts FROM o WHERE rn = 1
  UNION ALL
  SELECT n.k, n.rn, n.ts
  FROM chain c, LATERAL (
    SELECT o.k, o.rn, o.ts FROM o
    WHERE o.k = c.k AND o.ts >= c.ts + INTERVAL 30 SECOND
    ORDER BY o.rn LIMIT 1
  ) n
)
SELECT nullif(o.k, '') AS keyword, count(*) AS requests, count(c.rn) AS fresh,
       count(*) - count(c.rn) AS repeats
FROM o LEFT JOIN chain c ON c.k = o.k AND c.rn = o.rn
GROUP BY 1
