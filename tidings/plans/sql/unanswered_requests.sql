WITH {questions}, {folded_articles}
SELECT request_id, keyword, 'No news found' AS message FROM valid v
WHERE keyword <> ''
  AND NOT EXISTS (SELECT 1 FROM folded_articles a WHERE a.folded LIKE '%' || translate(v.keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
