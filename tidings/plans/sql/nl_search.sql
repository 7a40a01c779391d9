WITH {questions}, {folded_articles},
kws AS (SELECT DISTINCT keyword FROM valid WHERE keyword <> ''),
hits AS (
  SELECT keyword, row_id, row_number() OVER (PARTITION BY keyword ORDER BY row_id DESC) AS rank
  FROM kws JOIN folded_articles ON folded LIKE '%' || {fold_kw} || '%'
  QUALIFY rank <= 10
),
lists AS (SELECT keyword, list(row_id ORDER BY rank) AS ids FROM hits GROUP BY keyword),
latest AS (SELECT list(row_id ORDER BY row_id DESC) AS ids FROM (SELECT row_id FROM articles ORDER BY row_id DESC LIMIT 10))
SELECT q.request_id, q.question AS query, q.keyword, q.error,
       CASE WHEN q.error IS NOT NULL THEN NULL
            WHEN coalesce(q.keyword, '') = '' THEN (SELECT ids FROM latest)
            ELSE coalesce(l.ids, []) END AS result_ids
FROM q_kw q LEFT JOIN lists l ON l.keyword = q.keyword
