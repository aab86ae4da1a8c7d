"""DuckDB reference queries for the jobs that evaluate saved vote lines."""

from tomekin.plans.shared_sql import histogram_cte

_ITEMS = r"""
framed AS (
    SELECT line_id, regexp_extract(line, '(?s)^\(([0-9]{1,18}),List\(\((.*)\)\)\)$', ['book', 'items']) AS frame,
        string_split(frame['items'], '), (') AS items
    FROM vote_lines
),
fields AS (
    SELECT line_id, pos::INT AS pos, try_cast(frame.book AS BIGINT) AS book_id,
        regexp_extract(item, '(?s)^(.+),([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]{1,2})?)$', ['name', 'number']) AS field
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM framed)
),
items AS (
    SELECT line_id, pos, book_id,
        if(field.name LIKE '"%"', replace(field.name[2:-2], '""', '"'), field.name) AS subject,
        try_cast(field.number AS DOUBLE) AS score
    FROM fields
    QUALIFY bool_and(field.number <> '') OVER (PARTITION BY line_id)
)"""

_ACCURACY = f"""{_ITEMS},
judged AS (
    SELECT *, EXISTS (FROM book_labels l WHERE l.book_id = items.book_id AND contains(l.subject, items.subject)) AS hit
    FROM items
),
accuracy AS (
    SELECT line_id, book_id, count(*) FILTER (hit) AS hits, count(*) AS total, hits / total AS ratio,
        coalesce(sum(score) FILTER (hit), 0) AS hit_score
    FROM judged GROUP BY line_id, book_id
)"""

PARSE_SAVED_VOTES = f"WITH {_ITEMS} SELECT * FROM items"

VOTE_ACCURACY = f"WITH {_ACCURACY} SELECT * FROM accuracy"

VOTE_ACCURACY_HISTOGRAMS = f"""WITH {_ACCURACY},
points AS (SELECT unnest(['ratio', 'hit_score']) AS series, unnest([ratio, hit_score]) AS x FROM accuracy),
{histogram_cte(10)}
SELECT series AS measure, bin, lo, hi, n FROM histogram"""

VOTE_ACCURACY_FIT = f"""WITH {_ACCURACY}
SELECT count(*) AS n,
    if(count(DISTINCT hit_score) > 1, regr_slope(ratio, hit_score), NULL) AS slope,
    if(count(DISTINCT hit_score) > 1, regr_intercept(ratio, hit_score), NULL) AS intercept
FROM accuracy"""

VOTE_PRECISION_BY_POSITION = f"""WITH {_ACCURACY}
SELECT pos, count(*) AS n_votes, count(*) FILTER (hit) AS n_hits, n_hits / n_votes AS precision_rate,
    avg(score) AS mean_score
FROM judged SEMI JOIN book_labels USING (book_id) GROUP BY pos"""
