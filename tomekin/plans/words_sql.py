"""DuckDB reference queries for the exact dictionary and word count jobs."""

from tomekin.plans.shared_sql import DICTIONARY, WORD_CELLS

WORD_DICTIONARY = f"WITH {DICTIONARY} SELECT * FROM dictionary"

DOCUMENT_VECTORS = (
    f"WITH {WORD_CELLS} SELECT book_id, word, word_id, weight AS n FROM cells"
)

DICTIONARY_UPDATE = f"""WITH {DICTIONARY},
counted AS (
    SELECT word, count(*) FILTER (epoch(saved_at) < epoch(TIMESTAMP '2024-01-01')) AS n_old, n, n_old < 3 AS is_new
    FROM words JOIN book_texts USING (book_id) JOIN dictionary USING (word) GROUP BY word, n
),
numbered AS (SELECT *, row_number() OVER (ORDER BY is_new, word) - 1 AS word_id FROM counted)
SELECT word, n_old, n, is_new, if(is_new, NULL, word_id) AS old_id, word_id FROM numbered"""

TOKENIZER_WORD_COUNTS = r"""
WITH tokens AS (
    SELECT lang, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'))) AS word, true AS by_boundary FROM documents
    UNION ALL
    SELECT lang, unnest(regexp_extract_all(lower(text), '[a-z]+')), false FROM documents
)
SELECT coalesce(lang, '') AS lang, word, count(*) FILTER (by_boundary) AS n_boundary,
    count(*) FILTER (NOT by_boundary) AS n_ascii
FROM tokens WHERE regexp_full_match(word, '[a-z]{3,}') GROUP BY ALL"""
