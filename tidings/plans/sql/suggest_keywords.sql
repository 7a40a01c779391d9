WITH {questions}, {folded_articles},
gone AS (
  SELECT DISTINCT keyword FROM valid
  WHERE keyword <> '' AND NOT EXISTS (SELECT 1 FROM folded_articles WHERE folded LIKE '%' || keyword || '%')
),
words AS (SELECT DISTINCT row_id, unnest(regexp_extract_all(folded, '[a-z]+')) AS word FROM folded_articles),
counts AS (SELECT word, count(*) AS articles FROM words GROUP BY word)
SELECT keyword, word AS suggestion, levenshtein(keyword, word) AS distance, articles
FROM gone JOIN counts ON levenshtein(keyword, word) <= 2
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY levenshtein(keyword, word), articles DESC, word) = 1
