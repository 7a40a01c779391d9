SELECT row_id, category FROM articles WHERE category = 'sport'
