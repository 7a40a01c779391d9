WITH {questions},
latest AS (SELECT row_id, row_number() OVER (ORDER BY row_id DESC) AS rank FROM articles QUALIFY rank <= 10)
SELECT v.request_id, l.rank, l.row_id FROM valid v, latest l WHERE coalesce(v.keyword, '') = ''
