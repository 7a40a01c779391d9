SELECT row_number() OVER (ORDER BY row_id DESC) AS rank, row_id FROM articles
WHERE translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%tion%'
QUALIFY rank > 20 AND rank <= 30
