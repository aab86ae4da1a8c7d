"""DuckDB reference queries for the results of the streaming jobs once all input has been processed."""

from tomekin.plans.shared_sql import COSINES, DICTIONARY, VOTES

STREAM_WORD_COUNTS = f"""WITH {DICTIONARY}
SELECT word, n, count(DISTINCT book_id) AS n_books, min(saved_at) AS first_seen
FROM words JOIN book_texts USING (book_id) JOIN dictionary USING (word) GROUP BY word, n"""

STREAM_PREDICT_SUBJECTS = f"""WITH {DICTIONARY},
known AS (
    SELECT word, word_id FROM words JOIN dictionary USING (word)
    WHERE book_id IN (SELECT book_id FROM book_labels) GROUP BY ALL HAVING count(*) >= 3
),
cells AS (SELECT book_id, word_id, count(*) AS weight FROM words JOIN known USING (word) GROUP BY ALL),
{COSINES}, {VOTES}
SELECT * FROM votes WHERE book_id NOT IN (SELECT book_id FROM book_labels)"""
