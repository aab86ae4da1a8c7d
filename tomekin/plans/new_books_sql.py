"""DuckDB reference query for the incremental prediction update. It recomputes the old and new runs in full."""

from tomekin.plans.shared_sql import COSINES, VOTES, WORDS

PREDICTION_UPDATE = f"""WITH {WORDS},
old_books AS (SELECT book_id FROM book_texts WHERE saved_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
dictionary AS (
    SELECT word
    FROM words JOIN old_books USING (book_id)
    WHERE word NOT IN (SELECT regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') FROM stop_words)
    GROUP BY word
    HAVING count(*) >= 3
),
cells AS (SELECT book_id, word AS word_id, count(*) AS weight FROM words JOIN dictionary USING (word) GROUP BY ALL),
{COSINES},
old_scores AS (FROM scores WHERE book_id IN (FROM old_books) AND neighbor_id IN (FROM old_books)),
old_votes AS (WITH scores AS (FROM old_scores), {VOTES} FROM votes),
{VOTES},
lists AS (
    SELECT book_id, list(neighbor_id ORDER BY rank) AS ids,
        count(*) FILTER (neighbor_id NOT IN (FROM old_books)) AS n_new
    FROM ranked WHERE rank <= 10 GROUP BY book_id
)
SELECT book_id, book_id NOT IN (FROM old_books) AS is_new, coalesce(ids, []) AS neighbor_ids,
    coalesce(n_new, 0)::INT AS n_new_neighbors, top.subject AS top_subject, top.score AS top_score,
    old_top.subject AS old_top_subject
FROM book_texts
LEFT JOIN lists USING (book_id)
LEFT JOIN (FROM votes WHERE rank = 1) top USING (book_id)
LEFT JOIN (FROM old_votes WHERE rank = 1) old_top USING (book_id)"""
