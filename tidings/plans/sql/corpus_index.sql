WITH {folded_articles},
runs AS (SELECT DISTINCT row_id, unnest(regexp_extract_all(folded, '[a-z]+')) AS run FROM folded_articles)
SELECT run, count(*) AS articles, (list(row_id ORDER BY row_id DESC))[1:10] AS newest FROM runs GROUP BY run
