"""DuckDB reference query for the listing check."""

LISTING_CHECK = r"""
WITH lines AS (
    SELECT try_cast(regexp_extract(line, '^[[:space:]]*(0|[1-9][0-9]{0,17})\.txt[[:space:]]*$', 1) AS BIGINT) AS id
    FROM text_listing
)
SELECT id AS book_id, count(*) AS n_lines,
    id IN (SELECT book_id FROM book_texts WHERE text IS NOT NULL) AS has_text,
    id IN (SELECT book_id FROM word_vectors) AS has_vector,
    (SELECT count(DISTINCT subject) FROM book_labels WHERE book_id = id) AS n_subjects
FROM lines WHERE id IS NOT NULL GROUP BY id"""
