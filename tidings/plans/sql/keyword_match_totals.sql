WITH {questions}, {folded_articles},
kws AS (SELECT DISTINCT keyword FROM valid WHERE keyword <> '')
SELECT keyword, count(row_id) AS total, max(row_id) AS newest_row_id
FROM kws LEFT JOIN folded_articles ON folded LIKE '%' || {fold_kw} || '%'
GROUP BY keyword
