SELECT category, count(*) AS articles,
       count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS with_text,
       max(row_id) AS newest_row_id
FROM articles GROUP BY category
