SELECT copy_id, title
FROM copies
JOIN books USING (book_id)
ANTI JOIN loans USING (copy_id)
