"""DuckDB reference query for the corpus selection audit."""

from tomekin.plans.catalog_sql import ELIGIBLE_WORKS, TYPED_ROWS
from tomekin.plans.sizes_sql import UNIQUE_WORD_COUNTS

CORPUS_SELECTION_AUDIT = f"""WITH {TYPED_ROWS},
counted AS (
    SELECT book_id, unique_words FROM ({UNIQUE_WORD_COUNTS})
    WHERE book_id IN (SELECT book_id FROM book_texts WHERE text IS NOT NULL)
)
SELECT book_id,
    CASE
        WHEN book_id NOT IN (SELECT book_id FROM identified) THEN 'not_in_catalog'
        WHEN book_id NOT IN (SELECT book_id FROM english) THEN 'not_english'
        WHEN book_id NOT IN (SELECT book_id FROM ({ELIGIBLE_WORKS})) THEN 'no_frequent_subject'
        WHEN unique_words IS NULL THEN 'no_text'
        WHEN unique_words <= 1500 THEN 'too_small'
        WHEN unique_words >= 8000 THEN 'too_large'
        ELSE 'selected'
    END AS outcome,
    unique_words
FROM (SELECT book_id FROM identified UNION SELECT book_id FROM book_texts) LEFT JOIN counted USING (book_id)"""
