WITH {questions}, {folded_articles},
kws AS (SELECT DISTINCT keyword FROM valid WHERE keyword <> '')
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY row_id DESC) AS rank, row_id
FROM kws JOIN folded_articles ON folded LIKE '%' || {fold_kw} || '%'
QUALIFY rank <= 10
