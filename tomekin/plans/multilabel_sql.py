"""DuckDB reference queries for the multi-label jobs that use fixed folds."""

from tomekin.plans.shared_sql import LISTED, STORED_SCORES

_LABELS = """
truth AS (SELECT DISTINCT book_id, subject FROM book_labels),
books AS (SELECT DISTINCT book_id, ((book_id % 10 + 10) % 10)::INT AS fold FROM book_labels),
names AS (SELECT list(DISTINCT subject ORDER BY subject) AS all_subjects FROM book_labels)"""

# Fits one model per held-out fold listed in ``models(model)``. Fold -1 is empty, so its model trains on all books.
_MODELS = f"""{_LABELS}, {STORED_SCORES},
training AS (SELECT model, book_id FROM books JOIN models ON fold <> model),
neighbors AS (
    SELECT model, scores.book_id, neighbor_id FROM scores JOIN training ON training.book_id = neighbor_id
    QUALIFY row_number() OVER (PARTITION BY model, scores.book_id ORDER BY sim DESC, neighbor_id) <= 10
),
seen AS (
    SELECT model, neighbors.book_id, subject, count(*) AS n
    FROM neighbors JOIN truth ON truth.book_id = neighbor_id GROUP BY ALL
),
grid AS (
    SELECT *, unnest((SELECT all_subjects FROM names)) AS subject
    FROM (
        SELECT book_id, unnest((SELECT list(model) FROM models)) AS model
        FROM (SELECT book_id FROM books UNION SELECT book_id FROM scores)
    )
),
evidence AS (
    SELECT model, book_id, subject, coalesce(n, 0)::INT AS j, truth.book_id IS NOT NULL AS has_subject
    FROM grid LEFT JOIN seen USING (model, book_id, subject) LEFT JOIN truth USING (book_id, subject)
),
tallies AS (
    SELECT model, subject, j, count(*) FILTER (has_subject) AS carrying, count(*) FILTER (NOT has_subject) AS lacking
    FROM evidence JOIN training USING (model, book_id) GROUP BY ALL
),
fitted AS (
    SELECT model, subject, j::INT AS j, coalesce(carrying, 0) AS n_has, coalesce(lacking, 0) AS n_not,
        (1 + sum(n_has) OVER one) / (2 + sum(n_has + n_not) OVER one) AS prior,
        (1 + n_has) / (11 + sum(n_has) OVER one) AS p_j_has,
        (1 + n_not) / (11 + sum(n_not) OVER one) AS p_j_not
    FROM (SELECT *, unnest(range(11)) AS j FROM (SELECT DISTINCT model, subject FROM grid))
    LEFT JOIN tallies USING (model, subject, j)
    WINDOW one AS (PARTITION BY model, subject)
),
predictions AS (
    SELECT evidence.*, prior * p_j_has / (prior * p_j_has + (1 - prior) * p_j_not) AS probability,
        round(probability, 9) > 0.5 AS predicted,
        row_number() OVER (PARTITION BY model, book_id ORDER BY round(probability, 9) DESC, subject)::INT AS rank
    FROM evidence JOIN fitted USING (model, subject, j)
),
held_out AS (SELECT * FROM predictions JOIN books USING (book_id) WHERE fold = model)"""

_ONE_MODEL = f"models AS (SELECT -1 AS model), {_MODELS}"
_MODEL_PER_FOLD = f"models AS (SELECT unnest(range(10)) AS model), {_MODELS}"

LABEL_PRIORS = f"""WITH {_LABELS}
SELECT subject, count(*) AS n_books, (1 + count(*)) / (2 + m) AS p_has, 1 - p_has AS p_not
FROM (SELECT *, (SELECT count(*) FROM books) AS m FROM truth) GROUP BY subject, m"""

LABEL_MATRIX = f"""WITH {_LABELS}, {LISTED},
sets AS (
    SELECT book_id, list(subject ORDER BY subject) AS subjects, (SELECT all_subjects FROM names) AS all_subjects
    FROM truth WHERE book_id || '.txt' IN (SELECT name FROM listed) GROUP BY book_id
)
SELECT book_id, [list_contains(subjects, subject)::INT FOR subject IN all_subjects] AS flags, subjects FROM sets"""

FOLD_SUBSETS = f"""WITH {_LABELS}, {STORED_SCORES},
sides AS (SELECT range::INT AS test_fold, unnest(['test', 'train']) AS side FROM range(10)),
members AS (SELECT test_fold, side, book_id FROM sides JOIN books ON (fold = test_fold) = (side = 'test')),
label_sizes AS (
    SELECT test_fold, side, count(DISTINCT book_id) AS n_books, count(subject) AS n_labels,
        count(DISTINCT subject) AS n_subjects
    FROM sides LEFT JOIN members USING (test_fold, side) LEFT JOIN truth USING (book_id) GROUP BY ALL
),
pair_sizes AS (
    SELECT a.test_fold, a.side, count(*) AS n, sum(sim) AS total
    FROM pairs JOIN members a ON a.book_id = low
    JOIN members b ON b.book_id = high AND b.test_fold = a.test_fold AND b.side = a.side
    GROUP BY ALL
)
SELECT label_sizes.*, coalesce(n, 0) AS n_pairs, coalesce(total, 0) AS sim_sum
FROM label_sizes LEFT JOIN pair_sizes USING (test_fold, side)"""

NEIGHBOR_LABEL_COUNTS = f"""WITH {_ONE_MODEL}
SELECT book_id, subject, j, has_subject FROM evidence SEMI JOIN books USING (book_id)"""

MLKNN_TRAIN = f"WITH {_ONE_MODEL} SELECT * EXCLUDE (model) FROM fitted"

MLKNN_PREDICT = f"""WITH {_ONE_MODEL}
SELECT book_id, subject, j, probability, predicted, rank FROM predictions ANTI JOIN books USING (book_id)"""

MLKNN_CROSS_VALIDATE = f"""WITH {_MODEL_PER_FOLD},
per_book AS (
    SELECT fold, book_id, avg((predicted <> has_subject)::INT) AS wrong,
        min_by((predicted <> has_subject)::INT, rank) AS top_wrong, max(rank) FILTER (has_subject) AS last_true
    FROM held_out GROUP BY ALL
)
SELECT fold, count(*) AS n_books, avg(wrong) AS hamming_loss, avg(top_wrong) AS one_error,
    avg(last_true) - 1 AS coverage
FROM per_book GROUP BY fold"""

MLKNN_SUBJECT_ERRORS = f"""WITH {_MODEL_PER_FOLD}
SELECT subject,
    count(*) FILTER (predicted AND has_subject) AS tp, count(*) FILTER (predicted AND NOT has_subject) AS fp,
    count(*) FILTER (NOT predicted AND has_subject) AS fn, count(*) FILTER (NOT predicted AND NOT has_subject) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM held_out GROUP BY subject"""

MLKNN_CALIBRATION = f"""WITH {_MODEL_PER_FOLD}
SELECT least(floor(round(10 * probability, 9)), 9)::INT AS bin, count(*) AS n, avg(probability) AS mean_probability,
    avg(has_subject::INT) AS share_true
FROM held_out GROUP BY bin"""

CLASSIFIER_COMPARISON = f"""WITH {_MODEL_PER_FOLD},
votes AS (
    SELECT model, neighbors.book_id, subject, sum(sim) / 10 AS vote
    FROM neighbors JOIN scores USING (book_id, neighbor_id) JOIN book_labels ON book_labels.book_id = neighbor_id
    GROUP BY ALL
),
carriers AS (SELECT model, subject, sum(n_has) AS n FROM fitted GROUP BY ALL),
by_method AS (
    SELECT unnest(['mlknn', 'vote', 'prior']) AS method, fold, book_id, subject, has_subject,
        unnest([probability, coalesce(vote, 0), n::DOUBLE]) AS score
    FROM held_out LEFT JOIN votes USING (model, book_id, subject) JOIN carriers USING (model, subject)
),
true_ranks AS (
    SELECT method, fold, book_id, row_number() OVER by_score AS rank, sum(has_subject::INT) OVER by_score AS place
    FROM by_method WINDOW by_score AS (PARTITION BY method, book_id ORDER BY round(score, 9) DESC, subject)
    QUALIFY has_subject
),
per_book AS (
    SELECT method, fold, book_id, min(rank) AS best, max(rank) AS worst, avg(place / rank) AS mean_precision
    FROM true_ranks GROUP BY ALL
)
SELECT method, fold, count(*) AS n_books, avg((best = 1)::INT) AS top_accuracy, avg(worst) - 1 AS coverage,
    avg(mean_precision) AS average_precision
FROM per_book GROUP BY ALL"""
