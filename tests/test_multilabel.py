"""Tests for stratification and for the options and outputs of the multi-label jobs."""

import random

import pytest

from tests.support import awkward
from tests.support.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.support.outputs import read_output_rows
from tomekin.operators import labels
from tomekin.plans import multilabel, multilabel_sql


def random_labels(n_books: int) -> list[tuple[int, str]]:
    """Generate skewed labels: subject A has about a third of the rows and co-occurs with H on odd book IDs."""
    rng = random.Random(n_books)
    subjects = "ABCDEFGH"
    weights = [12, 8, 5, 4, 3, 2, 1, 1]
    rows = [
        (book_id, subject)
        for book_id in range(n_books)
        for subject in rng.choices(subjects, weights, k=rng.randint(1, 3))
    ]
    return rows + [
        (book_id, "A") for book_id, subject in rows if subject == "H" and book_id % 2
    ]


@pytest.mark.parametrize(
    "name", ["mlknn_cross_validate", "mlknn_subject_errors", "mlknn_calibration"]
)
def test_high_prior_subjects_are_predicted_without_neighbors(spark, make_tables, name):
    rng = random.Random(0)
    priors = {"A": 0.85, "B": 0.65, "C": 0.3, "D": 0.1, "E": 0.02}
    tables = make_tables(
        book_labels=[
            (book_id, subject)
            for book_id in range(300)
            for subject, prior in priors.items()
            if rng.random() < prior
        ],
        stored_similarities=[
            (*rng.sample(range(300), 2), rng.random(), awkward.timestamp_at_day(0))
            for _ in range(250)
        ],
    )
    assert_matches_sql(
        getattr(multilabel, name)(spark, tables),
        tables,
        getattr(multilabel_sql, name.upper()),
    )


def test_held_out_predictions_meet_minimum_precision_and_recall(spark, larger_tables):
    totals = (
        multilabel.mlknn_subject_errors(spark, larger_tables)
        .groupBy()
        .sum("tp", "fp", "fn")
        .first()
    )
    true_positives, false_positives, false_negatives = totals
    assert true_positives > 2 * false_positives and true_positives > false_negatives / 4


def test_label_matrix_writes_column_mapping(spark, awkward_tables, output):
    multilabel.label_matrix(spark, awkward_tables, output)
    assert_rows(
        read_output_rows(output, "matrix_columns"),
        zip(sorted(awkward.SUBJECTS), range(len(awkward.SUBJECTS))),
    )


def test_exports_selected_folds(spark, make_tables, output):
    tables = make_tables(
        book_labels=[(1, "A"), (1, "A"), (12, "B"), (3, "A")],
        stored_similarities=[
            (a, b, sim, awkward.timestamp_at_day(0))
            for a, b, sim in [(12, 1, 0.5), (1, 12, 0.25), (1, 3, 1.0)]
        ],
    )
    assert (
        len(
            collect_sorted_rows(
                multilabel.fold_subsets(spark, tables, output, export_folds=[1, 2])
            )
        )
        == 20
    )
    assert_rows(read_output_rows(output, "labels"), [(1, "A"), (12, "B")])
    assert read_output_rows(output, "similarities") == [(1, 12, 0.5)]
