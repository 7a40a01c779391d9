WITH r AS (
  SELECT request_id, any_value(ts) AS ts, any_value(client_id) AS client_id,
         any_value(route) AS route, any_value(payload) AS payload
  FROM requests GROUP BY request_id
),
pieces AS (
  SELECT request_id,
         list_filter(string_split(payload, '&'), lambda p: p <> '') AS parts
  FROM r WHERE route = '/news'
),
entries AS (
  SELECT request_id,
         list_transform(parts, lambda p: struct_pack(
           k := coalesce(try(url_decode(replace(split_part(p, '=', 1), '+', ' '))), replace(split_part(p, '=', 1), '+', ' ')),
           v := CASE WHEN strpos(p, '=') > 0
                     THEN coalesce(try(url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' '))), replace(substr(p, strpos(p, '=') + 1), '+', ' '))
                     ELSE '' END
         )) AS e
  FROM pieces
),
firsts AS (
  SELECT request_id,
         list_filter(e, lambda x, i: list_position(list_transform(e, lambda y: y.k), x.k) = i) AS f
  FROM entries
)
,
calls AS (
  SELECT f.request_id,
         CASE WHEN len(list_filter(f.f, lambda x: x.k = 'category')) > 0 THEN nullif(list_filter(f.f, lambda x: x.k = 'category')[1].v, '') END AS category,
         list_filter(f.f, lambda x: x.k = 'keyword')[1].v AS given,
         list_filter(f.f, lambda x: x.k = 'page')[1].v AS page_text,
         list_filter(f.f, lambda x: x.k = 'limit')[1].v AS limit_text
  FROM firsts f
),
paged AS (
  SELECT request_id, category, given, nullif(given, '') AS keyword,
         CASE WHEN page_text IS NULL THEN 1
              WHEN regexp_full_match(page_text, '[0-9]+') AND try_cast(page_text AS BIGINT) >= 1 THEN try_cast(page_text AS BIGINT) END AS page,
         CASE WHEN limit_text IS NULL THEN 20
              WHEN regexp_full_match(limit_text, '[0-9]+') AND try_cast(limit_text AS BIGINT) >= 1 THEN try_cast(limit_text AS BIGINT) END AS "limit"
  FROM calls
),
hits AS (
  SELECT p.request_id, a.row_id,
         row_number() OVER (PARTITION BY p.request_id ORDER BY a.row_id DESC) AS rank
  FROM paged p JOIN articles a
    ON (p.category IS NULL OR a.category = p.category)
   AND (p.keyword IS NULL OR translate(a.text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            LIKE '%' || translate(p.keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%')
  WHERE p.page IS NOT NULL AND p."limit" IS NOT NULL
),
totals AS (
  SELECT p.request_id, count(h.row_id) AS total,
         coalesce(list(h.row_id ORDER BY h.rank) FILTER (
           WHERE h.rank > (p.page - 1) * p."limit" AND h.rank <= p.page * p."limit"), []) AS ids
  FROM paged p LEFT JOIN hits h ON h.request_id = p.request_id
  WHERE p.page IS NOT NULL AND p."limit" IS NOT NULL
  GROUP BY p.request_id, p.page, p."limit"
)
SELECT p.request_id,
       CASE WHEN p."limit" IS NOT NULL THEN p.page END AS page,
       CASE WHEN p.page IS NOT NULL THEN p."limit" END AS "limit", t.total,
       CASE WHEN t.total = 0 THEN 0 ELSE CAST(ceil(t.total / p."limit") AS BIGINT) END AS total_pages,
       t.ids AS result_ids,
       CASE WHEN p.page IS NULL OR p."limit" IS NULL THEN 'invalid page or limit' END AS error
FROM paged p LEFT JOIN totals t ON t.request_id = p.request_id
