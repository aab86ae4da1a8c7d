"""DuckDB reference queries for the mirror jobs that do not strip boilerplate."""

from tomekin.plans.catalog_sql import TYPED_ROWS

MIRROR_CANDIDATE_URIS = f"""WITH {TYPED_ROWS},
books AS (SELECT DISTINCT book_id, string_split(book_id::VARCHAR, '') AS digits FROM identified WHERE book_id > 0)
SELECT book_id, attempt, if(book_id < 10, '0', array_to_string(digits[:-2], '/')) || '/' || book_id AS directory,
    'http://mirror.example/books/' || directory || '/' || book_id || ending AS uri
FROM (SELECT *, unnest([1, 2, 3]) AS attempt, unnest(['.txt', '-8.txt', '-0.txt']) AS ending FROM books)"""

MARKER_USAGE = r"""
WITH lines AS (
    SELECT file_path, unnest(regexp_split_to_array(content, '[\n-\r\x1c-\x1e\x{85}\x{2028}\x{2029}]')) AS line
    FROM mirror_files
)
SELECT kind, prefix, count(DISTINCT file_path) AS n_files, count(line) AS n_lines
FROM (SELECT DISTINCT * FROM boilerplate_markers) LEFT JOIN lines ON starts_with(line, prefix)
WHERE kind IN ('start', 'end', 'legal_start', 'legal_end') GROUP BY ALL"""
