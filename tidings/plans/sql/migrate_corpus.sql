WITH loaded AS (
  SELECT row_number() OVER (ORDER BY row_id) AS row_id, views,
         CASE WHEN category NOT IN ({null_tokens}) THEN category END AS category,
         CASE WHEN text NOT IN ({null_tokens}) THEN text END AS text
  FROM articles
)
SELECT row_id, category, text, trim(split_part(text, '.', 1), {spaces}) AS title, views FROM loaded
