WITH {questions}, {folded_articles},
kws AS (SELECT DISTINCT keyword FROM valid WHERE keyword <> ''),
hits AS (
  SELECT keyword, row_id, row_number() OVER (PARTITION BY keyword ORDER BY row_id DESC) AS rank
  FROM kws JOIN folded_articles ON folded LIKE '%' || {fold_kw} || '%'
  QUALIFY rank <= 10
),
latest AS (SELECT row_id, row_number() OVER (ORDER BY row_id DESC) AS rank FROM articles QUALIFY rank <= 10),
res AS (
  SELECT v.request_id, h.rank, h.row_id FROM valid v JOIN hits h ON h.keyword = v.keyword
  UNION ALL
  SELECT v.request_id, l.rank, l.row_id FROM valid v, latest l WHERE coalesce(v.keyword, '') = ''
)
SELECT r.request_id, r.rank, r.row_id, substr(a.text, 1, 40) AS preview,
       '• [' || coalesce(nullif(a.category, ''), 'None') || '] ' || substr(a.text, 1, 40) || ' …' AS label
FROM res r JOIN articles a ON a.row_id = r.row_id
