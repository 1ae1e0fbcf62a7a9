-- Each name is cut in two at every place, with or without dropping the character there.
WITH names AS (
    SELECT name, min(name_id) AS id FROM catalog_names WHERE kind = 'author' GROUP BY name
), places AS (
    SELECT *, unnest(generate_series(0, length(name))) AS place FROM names
), halves AS (
    SELECT id, name, left(name, place) AS head, unnest([substr(name, place + 1), substr(name, place + 2)]) AS tail
    FROM places
)
SELECT DISTINCT a.id AS author_a, b.id AS author_b, a.name AS name_a, b.name AS name_b
FROM halves a
JOIN halves b USING (head, tail)
WHERE a.id < b.id
