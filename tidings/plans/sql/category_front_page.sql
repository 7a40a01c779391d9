SELECT category, row_number() OVER (PARTITION BY category ORDER BY row_id DESC) AS rank, row_id
FROM articles QUALIFY rank <= 10
