WITH {questions},
counts AS (
  SELECT epoch_us(ts) // 3600000000 AS h, keyword, count(*) AS requests FROM valid WHERE keyword <> '' GROUP BY 1, 2
),
compared AS (
  SELECT c.h, c.keyword, c.requests, CAST(coalesce(sum(p.requests), 0) AS BIGINT) AS before
  FROM counts c LEFT JOIN counts p ON p.keyword = c.keyword AND p.h BETWEEN c.h - 24 AND c.h - 1
  GROUP BY 1, 2, 3
)
SELECT make_timestamp(h * 3600000000) AS hour,
       row_number() OVER (PARTITION BY h ORDER BY 24 * requests - before DESC, keyword) AS rank, keyword, requests, before
FROM compared WHERE 24 * requests > before QUALIFY rank <= 10
