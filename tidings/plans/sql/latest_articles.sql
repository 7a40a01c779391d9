SELECT row_number() OVER (ORDER BY row_id DESC) AS rank, row_id
FROM articles QUALIFY rank <= 10
