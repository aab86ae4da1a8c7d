"""Test that catalog files with abbreviated RDF/XML syntax or custom namespaces parse like standard ones."""

import pyarrow as pa
import pytest

from tests.support.awkward import agent, ebook, make_rdf_document
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.outputs import read_output_rows, write_files
from tests.support.tables import timestamp_at_day
from tomekin.operators import prefixes
from tomekin.operators.patterns import GraphQuery
from tomekin.plans import graph
from tomekin.plans.run import Inputs
from tomekin.sources.rdf import parse_statements
from tomekin.streaming import jobs
from tomekin.streaming.feeds import Pace

BOOK_URI_PREFIX = "http://books.example/ebooks/"
MIXED_SYNTAX_RDF = make_rdf_document(
    '<lib:ebook rdf:about="ebooks/1" dcterms:title="Two&#10;lines " xml:lang="en" shelf="none">'
    '<dcterms:title rdf:parseType="Literal">In <i>italics</i></dcterms:title>'
    '<dcterms:issued rdf:datatype="date">2001-02-03</dcterms:issued>'
    '<dcterms:language rdf:value="en"/>'
    '<dcterms:subject rdf:parseType="Resource"><lib:memberOf rdf:resource="x"/><rdf:value>Sea</rdf:value>'
    "</dcterms:subject>"
    '<dcterms:creator><lib:agent rdf:about="agents/1" lib:name="Ann"/></dcterms:creator>'
    '<dcterms:creator rdf:nodeID="bo"/><lib:editor lib:name="No author"/>'
    '</lib:ebook><lib:agent rdf:nodeID="bo"><lib:name>Bo</lib:name></lib:agent>',
    '<rdf:Description rdf:about="ebooks/2" rdf:type="http://ns.example/library/ebook" dcterms:title="Undated">'
    '<dcterms:creator rdf:resource="agents/1"/></rdf:Description>',
)


def make_namespace_variant_files() -> dict[str, str]:
    """Build RDF files for books 1 to 5, each with a matching author ID and different namespace declarations."""
    documents = {
        book_id: make_rdf_document(
            ebook(book_id, agent("dcterms:creator", book_id, f"No. {book_id}"))
        )
        for book_id in range(1, 6)
    }
    unused_namespaces = " ".join(
        f'xmlns:p{number}="http://a.example/{number}"' for number in range(1001)
    )
    return {
        "1.rdf": documents[1],
        "2.rdf": documents[2].replace("xml:base", f"{unused_namespaces} xml:base"),
        "3.rdf": documents[3].replace("http://ns.example/library/", "urn:own:"),
        "4.rdf": documents[4].replace("http://ns.example/", "http://other.example/"),
        "5.rdf": documents[5]
        .replace("ns.ex", "x.ex")
        .replace("lib:", "b:")
        .replace(":lib=", ':lib="urn:idle:" xmlns:b='),
    }


def test_parses_mixed_abbreviated_and_full_syntax(spark, make_tables, output):
    files = [
        ("a.rdf", MIXED_SYNTAX_RDF, timestamp_at_day(0)),
        ("b.rdf", MIXED_SYNTAX_RDF, timestamp_at_day(0)),
        ("c.rdf", "<cut", timestamp_at_day(0)),
    ]
    tables = make_tables(rdf_files=files)
    expected_fields = [
        (1, "title", "Two\nlines ", "attribute"),
        (1, "title", "In italics", "element"),
        (1, "published", "2001-02-03", "element"),
        (1, "language", "en", "attribute"),
        (1, "subject", "Sea", "resource"),
        (1, "author", "Ann", "attribute"),
        (1, "author", "Bo", "element"),
        (2, "title", "Undated", "attribute"),
        (2, "author", "Ann", "attribute"),
    ]
    assert_rows(
        graph.rdf_field_forms(spark, tables, output),
        [
            (f"{BOOK_URI_PREFIX}{book_id}", *values)
            for book_id, *values in expected_fields
        ],
    )
    assert [
        path for path, _ in read_output_rows(output, "quarantine/catalog_files")
    ] == ["c.rdf"]
    titles = ("Two\nlines ", "In italics")
    authors = ("Ann", "Bo")
    expected_catalog = [
        (f"{BOOK_URI_PREFIX}1", title, "2001-02-03", "en", author, "Sea")
        for title in titles
        for author in authors
    ]
    assert_rows(graph.catalog_collate(spark, tables), expected_catalog)
    query = GraphQuery(
        ["?value"], [("?book", "dcterms:language|dcterms:subject/rdf:value", "?value")]
    )
    assert collect_sorted_rows(graph.rdf_custom_query(spark, tables, query=query)) == [
        ("Sea",),
        ("en",),
    ]


@pytest.mark.parametrize("short_forms", [True, False])
def test_rdf_triples_includes_abbreviated_syntax_only_when_enabled(
    spark, make_tables, short_forms
):
    tables = make_tables(rdf_files=[("a.rdf", MIXED_SYNTAX_RDF, timestamp_at_day(0))])
    literals_df = (
        graph.rdf_triples(spark, tables, short_forms=short_forms)
        .where("is_literal")
        .select("target")
    )
    assert (
        {("Ann",), ("en",), ("Sea",)} <= set(collect_sorted_rows(literals_df))
    ) == short_forms


@pytest.mark.parametrize("most_namespaces", [10, 1], ids=["filtered", "joined"])
def test_finds_all_books_across_namespace_variants(
    spark, tmp_path, monkeypatch, most_namespaces
):
    monkeypatch.setattr(prefixes, "MAX_FILTER_NAMESPACES", most_namespaces)
    inputs = Inputs(rdf=write_files(tmp_path, make_namespace_variant_files()))
    expected = [
        (f"{BOOK_URI_PREFIX}{book_id}", f"No. {book_id}") for book_id in range(1, 6)
    ]
    assert (
        collect_sorted_rows(
            graph.catalog_collate(spark, inputs).select("book", "author")
        )
        == expected
    )
    triple_patterns = [
        ("?book", "rdf:type", "lib:ebook"),
        ("?book", "dcterms:creator|p1000:by/lib:name", "?author"),
    ]
    assert (
        collect_sorted_rows(
            graph.rdf_custom_query(
                spark, inputs, query=GraphQuery(["?book", "?author"], triple_patterns)
            )
        )
        == expected
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_upsert_is_independent_of_batch_size(
    spark, tmp_path, output, files_per_batch
):
    inputs = Inputs(rdf=write_files(tmp_path / "rdf", make_namespace_variant_files()))
    catalog_df = jobs.stream_catalog_upsert(
        spark, inputs, output, pace=Pace(files_per_batch)
    )
    assert collect_sorted_rows(catalog_df.select("book", "titles")) == [
        (f"{BOOK_URI_PREFIX}{book_id}", ["A title"]) for book_id in range(1, 6)
    ]


def make_encoding_variant_files() -> tuple[dict[str, bytes], list[tuple[str, str]]]:
    """Return RDF files in several encodings and the expected (book, title) rows for the readable ones."""

    def encode_document(
        book_id: int,
        title: str,
        encoding: str,
        declared_encoding: str | None,
        bom: str = "",
    ) -> bytes:
        prolog = bom + (
            f"<?xml version='1.0' encoding = '{declared_encoding}'?>"
            if declared_encoding
            else ""
        )
        return make_rdf_document(ebook(book_id, titles=[title]), prolog=prolog).encode(
            encoding
        )

    readable_cases = [
        ("“Œuvres” – 5 €", "cp1252", "windows-1252"),
        ("Żółć", "iso8859-2", "ISO-8859-2"),
        ("Море", "koi8-r", "KOI8-R"),
        ("海の本", "shift_jis", "Shift_JIS"),
        ("Größe", "utf-16-le", "UTF-16", "\ufeff"),
        ("Größe", "utf-16-be", "UTF-16BE"),
        ("Größe", "utf-32-le", None, "\ufeff"),
        ("Größe", "utf-8", "ISO-8859-1", "\ufeff"),
        ("Größe", "utf-8", None),
        ("Größe", "latin-1", "UTF-8"),
    ]
    files = {
        f"{book_id}.rdf": encode_document(book_id, *case)
        for book_id, case in enumerate(readable_cases)
    }
    # These two files intentionally declare the wrong encoding.
    files |= {
        "ascii.rdf": encode_document(20, "Größe", "utf-8", "US-ASCII"),
        "runes.rdf": encode_document(21, "Sea", "utf-8", "runes"),
    }
    return files, [
        (f"{BOOK_URI_PREFIX}{book_id}", title)
        for book_id, (title, *_) in enumerate(readable_cases)
    ]


def test_detects_encoding_per_file(spark, tmp_path, output):
    files, expected_titles = make_encoding_variant_files()
    inputs = Inputs(rdf=write_files(tmp_path / "rdf", files))
    assert (
        collect_sorted_rows(
            graph.catalog_collate(spark, inputs, output).select("book", "title")
        )
        == expected_titles
    )
    assert sorted(
        path for path, _ in read_output_rows(output, "quarantine/catalog_files")
    ) == ["ascii.rdf", "runes.rdf"]
    catalog_df = jobs.stream_catalog_upsert(spark, inputs, str(tmp_path / "stream"))
    assert collect_sorted_rows(catalog_df.select("book", "titles")) == [
        (book_uri, [title]) for book_uri, title in expected_titles
    ]


def test_table_content_is_not_decoded_twice(spark, make_tables):
    content = make_rdf_document(
        ebook(1, titles=["Żółć"]), prolog='<?xml version="1.0" encoding="KOI8-R"?>'
    )
    catalog_df = graph.catalog_collate(
        spark, make_tables(rdf_files=[("a.rdf", content, timestamp_at_day(0))])
    )
    assert collect_sorted_rows(catalog_df.select("title")) == [("Żółć",)]


def test_rdf_id_resolves_against_xml_base_or_falls_back_to_file(spark, make_tables):
    def make_creator_element(uri: str) -> str:
        return f'<dcterms:creator rdf:resource="{uri}"/>'

    def make_document_without_base(book_id: int, name: str) -> str:
        document = make_rdf_document(
            ebook(book_id, make_creator_element("#own")),
            f'<lib:agent rdf:ID="own" lib:name="{name}"/>',
        )
        return document.replace('xml:base="http://books.example/"', "").replace(
            "ebooks/", BOOK_URI_PREFIX
        )

    documents = [
        make_rdf_document(
            '<lib:agent rdf:ID="ann" lib:name="Ann"/>',
            ebook(1, make_creator_element("#ann")),
        ),
        make_rdf_document(ebook(2, make_creator_element("http://books.example/#ann"))),
        make_document_without_base(3, "Bo"),
        make_document_without_base(4, "Cy"),
    ]
    tables = make_tables(
        rdf_files=[
            (f"{number}.rdf", content, timestamp_at_day(0))
            for number, content in enumerate(documents)
        ]
    )
    expected = [
        (f"{BOOK_URI_PREFIX}{book_id}", name)
        for book_id, name in enumerate(["Ann", "Ann", "Bo", "Cy"], start=1)
    ]
    assert_rows(graph.rdf_book_authors(spark, tables), expected)


def test_parse_statements_limits_output_batch_size(spark, monkeypatch):
    files_df = spark.createDataFrame([], "file_path string, content string")
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda _, parse, schema: parse)
    book_ids = range(4000)
    contents = [
        make_rdf_document(ebook(book_id, titles=["Tides"])) for book_id in book_ids
    ]
    input_batch = pa.record_batch(
        {"file_path": [f"{book_id}.rdf" for book_id in book_ids], "content": contents}
    )
    output_batches = list(parse_statements(files_df, {})([input_batch]))
    assert max(map(len, output_batches)) < 5100
    assert pa.Table.from_batches(output_batches)["name"].to_pylist().count(
        "dcterms:title"
    ) == len(book_ids)
