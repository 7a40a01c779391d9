SELECT row_id FROM articles
WHERE category = 'tech'
  AND translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%tion%'
