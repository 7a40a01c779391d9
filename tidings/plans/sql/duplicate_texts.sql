SELECT min(row_id) AS first_row_id, count(*) AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM articles WHERE text IS NOT NULL AND text <> ''
GROUP BY text HAVING count(*) >= 2
