"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

The reference queries define each job's expected output as simply as possible. They use all-pairs joins where that is
simplest, and are meant for test data only.
"""

LISTED = """
listed AS (SELECT DISTINCT regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS name FROM text_listing)"""

WORDS = r"""
words AS (
    SELECT book_id, word
    FROM (SELECT book_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'))) AS word FROM book_texts)
    WHERE regexp_full_match(word, '[a-z]{3,}')
)"""

DICTIONARY = f"""{WORDS},
dictionary AS (
    SELECT word, count(*) AS n, row_number() OVER (ORDER BY word) - 1 AS word_id
    FROM words
    WHERE word NOT IN (SELECT regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') FROM stop_words)
    GROUP BY word
    HAVING count(*) >= 3
)"""

WORD_CELLS = f"""{DICTIONARY},
cells AS (SELECT book_id, word, word_id, count(*) AS weight FROM words JOIN dictionary USING (word) GROUP BY ALL)"""

TFIDF_CELLS = f"""{LISTED},
chosen AS (SELECT * FROM word_vectors WHERE book_id || '.txt' IN (SELECT name FROM listed)),
counts AS (SELECT book_id, unnest(vec_index) AS word_id, unnest(vec_data)::BIGINT AS n FROM chosen),
frequencies AS (
    SELECT word_id, count(*) AS df, sum(n)::BIGINT AS total_n, log10((SELECT count(*) FROM chosen) / count(*)) AS idf
    FROM counts GROUP BY word_id
),
cells AS (SELECT book_id, word_id, n, n * idf AS weight FROM counts JOIN frequencies USING (word_id) WHERE idf > 0)"""

# Requires ``cells``. Computes the cosine similarity of every pair of books that share a word, in both directions.
COSINES = """
norms AS (SELECT book_id, sqrt(sum(weight * weight)) AS norm FROM cells GROUP BY book_id),
dots AS (
    SELECT a.book_id, b.book_id AS neighbor_id, sum(a.weight * b.weight) AS dot
    FROM cells a JOIN cells b ON a.word_id = b.word_id AND a.book_id <> b.book_id
    GROUP BY ALL
),
scores AS (
    SELECT dots.*, dot / (a.norm * b.norm) AS sim, round(sim, 9) AS strength
    FROM dots JOIN norms a ON a.book_id = dots.book_id JOIN norms b ON b.book_id = dots.neighbor_id
)"""

STORED_SCORES = """
pairs AS (
    SELECT least(book_a, book_b) AS low, greatest(book_a, book_b) AS high, max(sim)::DOUBLE AS sim
    FROM stored_similarities WHERE isfinite(sim) AND book_a <> book_b
    GROUP BY ALL
),
scores AS (
    SELECT low AS book_id, high AS neighbor_id, sim, sim AS strength FROM pairs
    UNION ALL
    SELECT high, low, sim, sim FROM pairs
)"""

# Requires ``scores``. Ranks all candidate neighbors of each book.
RANKED = """
ranked AS (
    SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY strength DESC, neighbor_id)::INT AS rank,
        neighbor_id, sim
    FROM scores
)"""

RANKED_LABELLED = """
ranked AS (
    SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY strength DESC, neighbor_id)::INT AS rank,
        neighbor_id, sim
    FROM scores WHERE neighbor_id IN (SELECT book_id FROM book_labels)
)"""

VOTES = f"""{RANKED_LABELLED},
votes AS (
    SELECT ranked.book_id, subject, sum(sim) / 10 AS score,
        row_number() OVER (PARTITION BY ranked.book_id ORDER BY round(score, 9) DESC, subject)::INT AS rank
    FROM ranked JOIN book_labels ON book_labels.book_id = neighbor_id
    WHERE ranked.rank <= 10
    GROUP BY ranked.book_id, subject
)"""


def histogram_cte(bins: int) -> str:
    """Build the CTEs that compute ``histogram(series, bin, lo, hi, n)`` from ``points(series, x)``."""
    return f"""
spans AS (
    SELECT series, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin, min(x) - margin AS low, max(x) + margin - low AS width
    FROM points GROUP BY series
),
binned AS (
    SELECT series, least(floor(round({bins} * (x - low) / width, 9)), {bins - 1}) AS bin, count(*) AS n
    FROM points JOIN spans USING (series) GROUP BY ALL
),
histogram AS (
    SELECT series, bin::INT AS bin, low + width * bin / {bins} AS lo, low + width * (bin + 1) / {bins} AS hi,
        coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range({bins})) AS bin FROM spans) LEFT JOIN binned USING (series, bin)
)"""
