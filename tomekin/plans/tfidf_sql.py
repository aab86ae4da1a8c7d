"""DuckDB reference queries for the exact TF-IDF jobs."""

from tomekin.plans.shared_sql import COSINES, RANKED, TFIDF_CELLS, VOTES

_MATRIX = f"""{TFIDF_CELLS}, {COSINES},
axis AS (
    SELECT book_id, norm, row_number() OVER (ORDER BY book_id) - 1 AS pos, count(*) OVER () AS n_books
    FROM chosen LEFT JOIN norms USING (book_id)
),
matrix AS (
    SELECT a.book_id AS book_a, b.book_id AS book_b, a.pos AS pos_a, b.pos AS pos_b, a.n_books,
        CASE WHEN a.book_id = b.book_id THEN 1 WHEN a.norm * b.norm > 0 THEN coalesce(scores.sim, 0) END AS sim
    FROM axis a JOIN axis b USING (n_books)
    LEFT JOIN scores ON scores.book_id = a.book_id AND scores.neighbor_id = b.book_id
)"""

DOCUMENT_FREQUENCY = f"WITH {TFIDF_CELLS} SELECT * FROM frequencies"

TFIDF_VECTORS = f"""WITH {TFIDF_CELLS},
packed AS (
    SELECT book_id, list(weight ORDER BY word_id) AS weights, list(word_id ORDER BY word_id) AS ids
    FROM cells GROUP BY book_id
)
SELECT book_id, vec_size, coalesce(len(ids), 0)::INT AS nnz, coalesce(weights, []) AS vec_data,
    coalesce(ids, []) AS vec_index
FROM chosen LEFT JOIN packed USING (book_id)"""

TOP_TFIDF_WORDS = f"""WITH {TFIDF_CELLS}
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 9) DESC, word_id)::INT AS rank,
    word_id, n, weight
FROM cells QUALIFY rank <= 20"""

TFIDF_NEAREST_BOOKS = (
    f"WITH {TFIDF_CELLS}, {COSINES}, {RANKED} SELECT * FROM ranked WHERE rank <= 10"
)

NEAREST_BOOK_SHARED_WORDS = f"""WITH {TFIDF_CELLS}, {COSINES}, {RANKED},
units AS (SELECT book_id, word_id, weight / norm AS unit FROM cells JOIN norms USING (book_id))
SELECT ranked.book_id, neighbor_id, sim,
    row_number() OVER (PARTITION BY ranked.book_id ORDER BY round(a.unit * b.unit, 9) DESC, a.word_id)::INT AS place,
    a.word_id, a.unit * b.unit AS contribution
FROM ranked JOIN units a USING (book_id) JOIN units b ON b.book_id = neighbor_id AND b.word_id = a.word_id
WHERE rank = 1 QUALIFY place <= 5"""

TFIDF_SUBJECT_VOTE = f"WITH {TFIDF_CELLS}, {COSINES}, {VOTES} SELECT * FROM votes"

SIMILAR_PAIRS_THRESHOLD = f"""WITH {TFIDF_CELLS}, {COSINES}
SELECT book_id AS book_a, neighbor_id AS book_b, sim FROM scores WHERE book_id < neighbor_id AND strength >= 0.3"""

# 499 x 499 is the largest square chunk with fewer than 250,000 cells.
SIMILARITY_MATRIX_CHUNKS = f"""WITH {_MATRIX}
SELECT book_a, book_b, sim, pos_a // 499 * ((n_books + 498) // 499) + pos_b // 499 AS chunk FROM matrix"""

SIMILARITY_CHUNKS_BY_COUNT = f"""WITH {_MATRIX},
quarters AS (
    SELECT book_id, n_books // 2 AS half,
        (pos >= half // 2)::INT + (pos >= half)::INT + (pos >= half + (n_books - half) // 2)::INT AS quarter
    FROM axis
)
SELECT 4 * a.quarter + b.quarter AS chunk, min(book_a) AS first_a, max(book_a) AS last_a, min(book_b) AS first_b,
    max(book_b) AS last_b, count(*) AS n_cells, count(*) - count(sim) AS n_null, coalesce(sum(sim), 0) AS sim_sum
FROM matrix JOIN quarters a ON a.book_id = book_a JOIN quarters b ON b.book_id = book_b GROUP BY chunk"""

COMPACT_SIMILARITY_MATRIX = f"""WITH {_MATRIX}
SELECT book_a AS book_id, pos_a AS pos, list(sim::FLOAT ORDER BY pos_b) AS sims FROM matrix GROUP BY ALL"""
