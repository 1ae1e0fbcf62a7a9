SELECT * EXCLUDE (book_id) FROM copies WHERE status = 'Disponible'
