"""DuckDB reference queries for the stored count vector jobs."""

_SUBJECT_CELLS = """
members AS (SELECT DISTINCT book_id, subject FROM book_labels JOIN word_vectors USING (book_id)),
cells AS (
    SELECT book_id, subject, unnest(vec_index) AS word_id, unnest(vec_data)::BIGINT AS n
    FROM members JOIN word_vectors USING (book_id)
),
totals AS (SELECT subject, word_id, sum(n)::BIGINT AS summed, max_by(n, book_id) AS latest FROM cells GROUP BY ALL)"""

VECTOR_NORMS = """
SELECT book_id, coalesce(list_sum(vec_data), 0)::BIGINT AS n_tokens,
    coalesce(list_sum([n::BIGINT * n FOR n IN vec_data]), 0)::BIGINT AS sum_squares, sqrt(sum_squares) AS norm
FROM word_vectors"""

VECTOR_LOOKUP = """
SELECT book_id, word_id, list_contains(vec_index, word_id) AS present,
    vec_data[list_position(vec_index, word_id)]::BIGINT AS n, coalesce(n, vec_default) AS n_or_default
FROM (SELECT *, unnest([0, 1, 412, 13825, 34992, 50000]) AS word_id FROM word_vectors)"""

SUBJECT_VECTOR_MERGE = f"""WITH {_SUBJECT_CELLS},
packed AS (
    SELECT subject, list(word_id ORDER BY word_id) AS ids, list(summed ORDER BY word_id) AS sums,
        list(latest ORDER BY word_id) AS lasts
    FROM totals GROUP BY subject
)
SELECT subject, n_books, coalesce(len(ids), 0)::INT AS nnz, coalesce(ids, []) AS vec_index,
    coalesce(sums, []) AS summed, coalesce(lasts, []) AS latest
FROM (SELECT subject, count(*) AS n_books FROM members GROUP BY subject) LEFT JOIN packed USING (subject)"""

SUBJECT_VECTOR_FIT = f"""WITH {_SUBJECT_CELLS},
sides AS (
    SELECT book_id, subject, coalesce(n, 0) AS own, coalesce(summed, 0) - own AS rest
    FROM members LEFT JOIN totals USING (subject) LEFT JOIN cells USING (book_id, subject, word_id)
)
SELECT book_id, subject, count(*) FILTER (own > 0 AND rest > 0)::INT AS n_common, sum(own * rest)::BIGINT AS dot,
    dot / nullif(sqrt(sum(own * own)) * sqrt(sum(rest::HUGEINT * rest)), 0) AS sim
FROM sides GROUP BY book_id, subject"""
