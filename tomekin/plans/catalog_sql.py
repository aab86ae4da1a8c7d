"""DuckDB reference queries for the flat catalog jobs."""

from tomekin.plans.shared_sql import histogram_cte

TYPED_ROWS = r"""
typed AS (
    SELECT try_cast(regexp_extract(book, '(?:^|/)([0-9]{1,18})$', 1) AS BIGINT) AS book_id,
        regexp_replace(title, '\r\n|\n', ': ', 'g') AS title,
        CASE WHEN regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND published NOT LIKE '0000%'
            THEN try_cast(published AS DATE) END AS published,
        language, author, subject
    FROM catalog_rows
),
identified AS (SELECT * FROM typed WHERE book_id IS NOT NULL),
works AS (SELECT DISTINCT book_id, title, published FROM identified),
english AS (SELECT DISTINCT book_id FROM identified WHERE language = 'en')"""

_ENTRIES = f"""{TYPED_ROWS},
pieces AS (
    SELECT true AS split, book_id, unnest(regexp_split_to_array(subject, '[[:space:]]+--[[:space:]]+')) AS piece
    FROM identified
    UNION
    SELECT false, book_id, subject FROM identified
),
both_entries AS (
    SELECT split, book_id, piece, coalesce(class_name, piece) AS subject
    FROM pieces LEFT JOIN subject_codes ON code = piece WHERE piece <> ''
),
entries AS (SELECT * FROM both_entries WHERE split),
frequencies AS (
    SELECT subject, n, n / sum(n) OVER () AS frequency, quantile_cont(n::DOUBLE, 0.995) OVER () AS threshold,
        n > round(threshold, 9) AS is_frequent
    FROM (SELECT subject, count(*) AS n FROM entries GROUP BY subject)
),
eligible AS (
    SELECT book_id, subject, frequency FROM entries JOIN frequencies USING (subject) JOIN english USING (book_id)
    WHERE is_frequent
)"""

ELIGIBLE_WORKS = f"""WITH {_ENTRIES}
SELECT book_id, title, published, subject, frequency AS subject_freq
FROM eligible JOIN works USING (book_id)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY frequency DESC, subject, title, published NULLS LAST) = 1"""

ELIGIBLE_LABELS = f"WITH {_ENTRIES} SELECT book_id, subject FROM eligible"

CATALOG_NORMALIZE = f"""WITH {TYPED_ROWS}
SELECT *, CASE WHEN book_id IS NULL THEN 'bad_id' WHEN published IS NULL THEN 'bad_date' END AS problem FROM typed"""

CATALOG_PREVIEW = f"{CATALOG_NORMALIZE} ORDER BY ALL NULLS LAST LIMIT 5"

CATALOG_BOOK_RECORDS = f"""WITH {TYPED_ROWS}
SELECT book_id,
    list_sort(list_distinct(list(title))) AS titles,
    list_sort(list_distinct(list(published))) AS dates,
    list_sort(list_distinct(list(language))) AS languages,
    list_sort(list_distinct(list(author))) AS authors,
    list_sort(list_distinct(list(subject))) AS subjects,
    count(*) AS n_rows
FROM identified GROUP BY book_id"""

CATALOG_WORK_SUBJECTS = f"""WITH {_ENTRIES}
SELECT book_id, title, published, piece, subject FROM works JOIN entries USING (book_id)"""

SUBJECT_FREQUENCY = f"WITH {_ENTRIES} SELECT * FROM frequencies"

LABEL_THRESHOLD_SWEEP = f"""WITH {_ENTRIES},
counts AS (SELECT split, subject, count(*) AS n FROM both_entries GROUP BY ALL),
thresholds AS (
    SELECT split, unnest([950, 990, 995, 999]) AS permille,
        unnest(quantile_cont(n::DOUBLE, [0.95, 0.99, 0.995, 0.999])) AS threshold
    FROM counts GROUP BY split
),
frequent AS (SELECT split, permille, subject FROM counts JOIN thresholds USING (split) WHERE n > round(threshold, 9)),
kept AS (SELECT split, subject, book_id FROM both_entries JOIN english USING (book_id))
SELECT split AS split_hierarchical, permille, count(DISTINCT frequent.subject) AS n_frequent,
    count(DISTINCT kept.subject) AS number_labels, count(DISTINCT book_id) AS n_books, count(book_id) AS n_label_rows
FROM (SELECT split, unnest([950, 990, 995, 999]) AS permille FROM (VALUES (true), (false)) AS choices(split))
LEFT JOIN frequent USING (split, permille)
LEFT JOIN kept USING (split, subject)
GROUP BY ALL"""

PUBLICATION_YEAR_HISTOGRAM = f"""WITH {TYPED_ROWS},
points AS (SELECT 'year' AS series, year(published) AS x FROM works WHERE published IS NOT NULL), {histogram_cte(100)}
SELECT bin, lo, hi, n AS n_works FROM histogram"""

CATALOG_LANGUAGES = f"""WITH {TYPED_ROWS}
SELECT language, count(DISTINCT book_id) AS n_books, count(DISTINCT book_id) FILTER (subject <> '') AS n_with_subject
FROM identified GROUP BY language"""

LABEL_CATALOG_AGREEMENT = f"""WITH {_ENTRIES},
curated AS (SELECT DISTINCT book_id, subject FROM book_labels SEMI JOIN entries USING (book_id)),
listed AS (SELECT DISTINCT book_id, subject FROM entries SEMI JOIN book_labels USING (book_id))
SELECT subject, count(curated.book_id) AS n_curated, count(listed.book_id) AS n_catalog,
    n_curated + n_catalog - count(*) AS n_both, n_both / count(*) AS overlap
FROM curated FULL JOIN listed USING (book_id, subject) GROUP BY subject HAVING n_curated > 0"""
