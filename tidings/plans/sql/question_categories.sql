WITH {questions},
hits AS (
  SELECT v.request_id, a.category, t.pos
  FROM valid v, unnest(v.tokens) WITH ORDINALITY AS t(alias, pos)
  JOIN category_aliases a ON a.alias = t.alias
)
SELECT v.request_id, (SELECT arg_min(h.category, h.pos) FROM hits h WHERE h.request_id = v.request_id) AS category
FROM valid v
