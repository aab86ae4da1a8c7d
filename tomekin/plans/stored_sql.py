"""DuckDB reference queries for the stored similarity jobs."""

from tomekin.plans.shared_sql import RANKED, RANKED_LABELLED, STORED_SCORES, VOTES

STORED_NEAREST_BOOKS = (
    f"WITH {STORED_SCORES}, {RANKED} SELECT * FROM ranked WHERE rank <= 10"
)

STORED_SUBJECT_VOTE = f"WITH {STORED_SCORES}, {VOTES} SELECT * FROM votes"

VOTE_K_SWEEP = f"""WITH {STORED_SCORES}, {RANKED_LABELLED},
ks AS (SELECT unnest([1, 3, 5, 10, 20]) AS k),
winners AS (
    SELECT k, ranked.book_id, subject
    FROM ranked JOIN ks ON rank <= k JOIN book_labels ON book_labels.book_id = neighbor_id
    WHERE ranked.book_id IN (SELECT book_id FROM book_labels)
    GROUP BY k, ranked.book_id, subject
    QUALIFY row_number() OVER (PARTITION BY k, ranked.book_id ORDER BY round(sum(sim), 9) DESC, subject) = 1
)
SELECT k, count(book_id) AS n_books, count(correct) AS n_correct, n_correct / nullif(n_books, 0) AS accuracy
FROM ks LEFT JOIN winners USING (k)
LEFT JOIN (SELECT DISTINCT book_id, subject, true AS correct FROM book_labels) USING (book_id, subject)
GROUP BY k"""

SIMILARITY_STORE_MERGE = """
SELECT least(s.book_a, s.book_b) AS book_a, greatest(s.book_a, s.book_b) AS book_b,
    first(s.sim ORDER BY s.run_at DESC, s.sim DESC)::DOUBLE AS sim, max(s.run_at) AS run_at,
    count(DISTINCT s.run_at) AS n_runs
FROM stored_similarities s WHERE isfinite(s.sim) AND s.book_a <> s.book_b GROUP BY 1, 2"""

NEIGHBOR_POPULARITY = f"""WITH {STORED_SCORES}, {RANKED}
SELECT neighbor_id AS book_id, count(*) AS times_chosen, count(*) FILTER (rank = 1) AS times_first, avg(sim) AS mean_sim
FROM ranked WHERE rank <= 10 GROUP BY neighbor_id"""

VOTE_CONFUSIONS = f"""WITH {STORED_SCORES}, {VOTES},
wrong AS (SELECT book_id, subject AS voted FROM votes ANTI JOIN book_labels USING (book_id, subject) WHERE rank = 1)
SELECT voted, subject AS actual, count(DISTINCT book_id) AS n_books
FROM wrong JOIN book_labels USING (book_id) GROUP BY ALL"""
