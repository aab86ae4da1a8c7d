"""Tests for catalog file handling, catalog merges and custom graph queries."""

from pathlib import Path

import pytest

from tests.support import plain_catalog
from tests.support.awkward import (
    agent,
    ebook,
    make_rdf_document,
    make_blank_node_property,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.outputs import read_output_csv, read_output_rows, stopping_at
from tests.support.tables import timestamp_at_day
from tomekin.errors import MissingInputError
from tomekin.operators import patterns
from tomekin.operators.patterns import GraphQuery
from tomekin.plans import graph
from tomekin.plans.run import Inputs, Run
from tomekin.sources import storage
from tomekin.sources.rdf import STANDARD_NAMESPACES, Namespaces

FIELDS = ["book", "title", "published", "language", "author", "subject"]
BOOK_URI_PREFIX = "http://books.example/ebooks/"
NAMESPACES = Namespaces(
    rdf="http://ns.example/rdf#",
    dcterms="http://ns.example/terms/",
    lib="http://ns.example/library/",
)


@pytest.fixture(scope="module")
def triples(spark, awkward_tables):
    return graph.rdf_triples(spark, awkward_tables)


def test_catalog_collate_writes_csv_and_quarantines_unreadable_files(
    spark, awkward_tables, output
):
    graph.catalog_collate(spark, awkward_tables, output)
    expected = [
        tuple(value or "" for value in row)
        for row in plain_catalog.catalog_collate(awkward_tables)
    ]
    assert_rows(read_output_csv(output, "catalog", FIELDS), expected)
    quarantined_paths = {
        path for path, _ in read_output_rows(output, "quarantine/catalog_files")
    }
    assert quarantined_paths == {f"drop-{number}/bk.rdf" for number in range(13, 17)}


@pytest.mark.parametrize("job", [graph.catalog_collate])
def test_missing_catalog_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match=f"There is nothing at {tmp_path}"):
        job(spark, str(tmp_path))


def test_merge_is_idempotent_and_interrupted_write_preserves_catalog(
    spark, awkward_tables, make_tables, output
):
    merged_rows = [
        row[:6]
        for row in collect_sorted_rows(
            graph.catalog_refresh_merge(spark, awkward_tables, output)
        )
    ]
    rerun_inputs = Inputs(awkward_tables, catalog=f"{output}/catalog")
    assert_rows(
        graph.catalog_refresh_merge(spark, rerun_inputs, output).drop("status"),
        merged_rows,
    )

    run = Run(
        spark,
        make_tables(
            rdf_files=[("new.rdf", make_rdf_document(ebook(4711)), timestamp_at_day(0))]
        ),
        output,
    )
    with stopping_at(storage, "create_file"):
        run.save_table("catalog", run.catalog())
    assert_rows(Run(spark, rerun_inputs).catalog(), merged_rows)


def test_catalog_uses_namespaces_declared_in_files(spark, make_tables):
    content = make_rdf_document(
        ebook(1, agent("dcterms:creator", 1, "Ann"), language=["en"])
    )
    for prefix, standard_uri in STANDARD_NAMESPACES.items():
        content = content.replace(NAMESPACES[prefix], standard_uri)
    content = (
        content.replace(NAMESPACES["lib"], "urn:own:")
        .replace("lib:", "own:")
        .replace(":lib=", ":own=")
    )
    tables = make_tables(rdf_files=[("a.rdf", content, timestamp_at_day(0))])
    assert collect_sorted_rows(graph.catalog_collate(spark, tables)) == [
        (f"{BOOK_URI_PREFIX}1", "A title", "2001-02-03", "en", "Ann", None)
    ]
    query = GraphQuery(["?name"], [("?agent", "own:name", "?name")])
    assert collect_sorted_rows(graph.rdf_custom_query(spark, tables, query=query)) == [
        ("Ann",)
    ]
    assert graph.rdf_book_authors(
        spark, Inputs(tables, namespaces=Namespaces(lib="urn:other:"))
    ).isEmpty()


@pytest.mark.parametrize("distinct", [True, False])
def test_query_deduplicates_only_when_distinct(triples, awkward_tables, distinct):
    query = GraphQuery(
        ["?book", "?subject"],
        [("?book", "dcterms:subject/rdf:value", "?subject")],
        distinct=distinct,
    )
    matches = [
        (row[1], row[-1])
        for row in plain_catalog.rdf_query_answers(awkward_tables)
        if row[0] == "subjects"
    ]
    assert len(set(matches)) < len(matches)
    assert_rows(
        patterns.answer(triples, query, NAMESPACES),
        set(matches) if distinct else matches,
    )


def test_example_query_reproduces_flat_catalog(spark, sample_tables, output):
    query = GraphQuery.from_json(
        (Path(__file__).parents[1] / "examples" / "flat_catalog.json").read_text()
    )
    expected = plain_catalog.catalog_collate(sample_tables)
    assert_rows(
        graph.rdf_custom_query(spark, sample_tables, output, query=query), expected
    )
    assert len(read_output_csv(output, "answer", FIELDS)) == len(expected)


def test_optional_group_binds_only_when_all_patterns_match(spark, make_tables):
    birthdate_xml = '<lib:agent rdf:about="agents/1"><lib:birthdate>1791</lib:birthdate></lib:agent>'
    bookshelf_xml = make_blank_node_property("lib:bookshelf", "Top")
    books = ebook(1, agent("lib:editor", 1, "Ann"), bookshelf_xml), ebook(
        2, agent("lib:editor", 2, "Bo")
    )
    tables = make_tables(
        rdf_files=[
            ("a.rdf", make_rdf_document(*books), timestamp_at_day(0)),
            ("b.rdf", make_rdf_document(birthdate_xml), timestamp_at_day(0)),
        ]
    )
    expected_default = [
        (f"{BOOK_URI_PREFIX}1", "A title", "Ann", "Top"),
        (f"{BOOK_URI_PREFIX}2", "A title", "Bo", None),
    ]
    assert_rows(graph.rdf_custom_query(spark, tables), expected_default)

    optional_group = [
        ("?book", "lib:editor", "?agent"),
        ("?agent", "lib:name", "?name"),
        ("?agent", "lib:birthdate", "?born"),
    ]
    query = GraphQuery(
        ["?book", "?name", "?born"],
        [("?book", "rdf:type", "lib:ebook")],
        [optional_group],
    )
    expected = [
        (f"{BOOK_URI_PREFIX}1", "Ann", "1791"),
        (f"{BOOK_URI_PREFIX}2", None, None),
    ]
    assert_rows(graph.rdf_custom_query(spark, tables, query=query), expected)


@pytest.mark.parametrize(
    ("pattern", "books"),
    [
        (("?book", "dcterms:creator/lib:name", '"Cy"'), "13"),
        (("?book", "dcterms:creator|lib:editor/lib:name", '"Cy"'), "123"),
        (
            (
                "<http://books.example/agents/1>",
                "^<http://ns.example/terms/creator>",
                "?book",
            ),
            "14",
        ),
        (("?book", "dcterms:creator", '"http://books.example/agents/1"'), ""),
        (("?book", "lib:editor/^lib:editor", "?book"), "2"),
    ],
)
def test_property_paths(triples, pattern, books):
    result_df = patterns.answer(triples, GraphQuery(["?book"], [pattern]), NAMESPACES)
    assert_rows(result_df, [(BOOK_URI_PREFIX + book_id,) for book_id in books])


@pytest.mark.parametrize(
    ("repeat", "books"), [("", "2"), ("?", "12"), ("+", "234"), ("*", "1234")]
)
def test_path_quantifiers_handle_cycles(spark, make_tables, repeat, books):
    sequels = {1: 2, 2: 3, 3: 4, 4: 2, 5: 1}
    series = [
        ebook(book_id, f'<lib:sequel rdf:resource="ebooks/{sequel_id}"/>')
        for book_id, sequel_id in sequels.items()
    ]
    tables = make_tables(
        rdf_files=[("a.rdf", make_rdf_document(*series), timestamp_at_day(0))]
    )
    query = GraphQuery(
        ["?book"], [(f"<{BOOK_URI_PREFIX}1>", f"lib:sequel{repeat}", "?book")]
    )
    assert_rows(
        graph.rdf_custom_query(spark, tables, query=query),
        [(BOOK_URI_PREFIX + book_id,) for book_id in books],
    )


def test_condition_can_reference_optional_and_unselected_variables(triples):
    optional_group = [("?agent", "lib:name", "?name")]
    query = GraphQuery(
        ["?book"],
        [("?book", "dcterms:creator", "?agent")],
        [optional_group],
        condition="name IS NULL",
    )
    assert collect_sorted_rows(patterns.answer(triples, query, NAMESPACES)) == [
        (f"{BOOK_URI_PREFIX}2",)
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (
            GraphQuery(["?a"], [("?a", "lib:name", "?b"), ("?c", "lib:name", "?d")]),
            "not all connected",
        ),
        (
            GraphQuery(
                ["?a"], [("?a", "lib:name", "?b")], [[("?c", "lib:name", "?d")]]
            ),
            "must share variables",
        ),
        (GraphQuery(["?z"], [("?a", "lib:name", "?b")]), "Select one or more"),
        (GraphQuery(["?a"], [("?a", "foaf:name", "?b")]), "prefixes"),
    ],
)
def test_rejects_invalid_queries_and_cross_joins(triples, query, message):
    with pytest.raises(ValueError, match=message):
        patterns.answer(triples, query, NAMESPACES)
