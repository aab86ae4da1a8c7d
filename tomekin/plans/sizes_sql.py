"""DuckDB reference queries for the text size jobs."""

from tomekin.plans.shared_sql import WORDS, histogram_cte

_SIZES = f"""{WORDS},
sizes AS (
    SELECT book_id, count(DISTINCT word) AS unique_words FROM book_texts LEFT JOIN words USING (book_id) GROUP BY ALL
),
in_range AS (SELECT * FROM sizes WHERE unique_words > 1500 AND unique_words < 8000),
in_band AS (
    SELECT *, sqrt(avg(abs(unique_words - mean_unique)) OVER ()) AS mad_root
    FROM (SELECT *, avg(unique_words) OVER () AS mean_unique FROM sizes)
    QUALIFY abs(unique_words - mean_unique) < 10 * mad_root
)"""

UNIQUE_WORD_COUNTS = f"WITH {_SIZES} SELECT book_id, book_id || '.txt' AS file_name, unique_words FROM sizes"

UNIQUE_WORD_FILTER = f"WITH {_SIZES} SELECT book_id, book_id || '.txt' AS line, unique_words FROM in_range"

UNIQUE_WORD_MEAN_BAND = f"WITH {_SIZES} SELECT * FROM in_band"

UNIQUE_WORD_HISTOGRAMS = f"""WITH {_SIZES},
points AS (
    SELECT 'all' AS series, unique_words AS x FROM sizes
    UNION ALL SELECT 'mean_band', unique_words FROM in_band
    UNION ALL SELECT 'range', unique_words FROM in_range
), {histogram_cte(100)}
SELECT series AS population, bin, lo, hi, n FROM histogram"""
