"""DuckDB reference queries for the main prediction job and its stages."""

from tomekin.plans.shared_sql import COSINES, RANKED_LABELLED, VOTES, WORD_CELLS

PREDICT_SUBJECTS = f"WITH {WORD_CELLS}, {COSINES}, {VOTES} SELECT * FROM votes"

SIMILARITY_PAIRS = f"""WITH {WORD_CELLS}, {COSINES}
SELECT book_id AS book_a, neighbor_id AS book_b, dot::BIGINT AS dot, sim FROM scores WHERE book_id < neighbor_id"""

NEAREST_LABELLED_BOOKS = f"""WITH {WORD_CELLS}, {COSINES}, {RANKED_LABELLED}
SELECT *, (SELECT list(subject ORDER BY subject) FROM book_labels WHERE book_id = neighbor_id) AS subjects
FROM ranked WHERE rank <= 10"""

PREDICT_AND_SCORE = f"""WITH {WORD_CELLS}, {COSINES}, {VOTES},
judged AS (
    SELECT *, EXISTS (FROM book_labels l WHERE l.book_id = votes.book_id AND contains(l.subject, votes.subject)) AS hit
    FROM votes
)
SELECT book_id, count(*) FILTER (hit) AS hits, count(*) AS total, hits / total AS ratio,
    coalesce(sum(score) FILTER (hit), 0) AS hit_score, min_by(subject, rank) AS top_subject,
    min_by(hit, rank) AS top_hit
FROM judged GROUP BY book_id"""
