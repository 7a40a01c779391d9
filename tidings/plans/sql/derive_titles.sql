SELECT row_id, trim(split_part(text, '.', 1), {spaces}) AS title FROM articles
