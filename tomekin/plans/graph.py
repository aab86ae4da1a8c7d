"""Jobs that parse and query the RDF/XML catalog files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tomekin.concurrency import run_concurrently
from tomekin.operators import catalog, patterns
from tomekin.operators.graph import CatalogGraph
from tomekin.operators.joins import cross_join_per_key
from tomekin.operators.patterns import GraphQuery
from tomekin.plans.run import Data, Run, cleans_up
from tomekin.sources.scratch import materialize

# Each book's contributors (creators or editors) and bookshelves.
CONTRIBUTORS_AND_SHELVES = GraphQuery(
    select=["?book", "?title", "?contributor", "?shelf"],
    where=[("?book", "rdf:type", "lib:ebook"), ("?book", "dcterms:title", "?title")],
    optional=[
        [("?book", "dcterms:creator|lib:editor/lib:name", "?contributor")],
        [("?book", "lib:bookshelf/rdf:value", "?shelf")],
    ],
)
# Property path from a book node to each catalog field.
FIELD_PATHS = {
    "title": "dcterms:title",
    "published": "dcterms:issued",
    "language": "dcterms:language/rdf:value",
    "author": "dcterms:creator/lib:name",
    "subject": "dcterms:subject/rdf:value",
}
# Query name -> (required fields, optional fields).
SAVED_QUERIES = {
    "all": (["title", "published"], ["language", "author", "subject"]),
    "required": (["title", "published", "language"], []),
    "authors": (["author"], []),
    "subjects": (["subject"], []),
}


def load_graph(run: Run, short_forms: bool = True) -> CatalogGraph:
    """Parse the run's catalog files into a graph. Unreadable files are quarantined."""
    graph = CatalogGraph.from_files(run.rdf_files(), run.inputs.namespaces, short_forms)
    run.quarantine("catalog_files", graph.unreadable_files())
    return graph


@cleans_up
def catalog_collate(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Flatten the catalog files into the catalog CSV.

    Each book has one row per combination of its titles, dates, languages, authors and subjects; title and date
    are required. Statements about the same book or author are merged across files.
    """
    run = Run(spark, data, output)
    return run.save_csv("catalog", load_graph(run).flat_catalog())


@cleans_up
def rdf_required_attributes(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write title, date and language as CSV for the books that have all three."""
    run = Run(spark, data, output)
    return run.save_csv("required_attributes", load_graph(run).required_attributes())


@cleans_up
def rdf_book_authors(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every book's authors as CSV, including authors whose name appears only in another file."""
    run = Run(spark, data, output)
    return run.save_csv("book_authors", load_graph(run).authors())


@cleans_up
def rdf_book_subjects(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Write every book's subject headings and class codes as CSV."""
    run = Run(spark, data, output)
    return run.save_csv("book_subjects", load_graph(run).subjects())


@cleans_up
def rdf_field_forms(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """List every book's titles, dates, languages, authors and subjects, with the RDF/XML syntax used for each value.

    The ``form`` is 'attribute' or 'resource' for the RDF/XML short forms, and 'element' otherwise. It shows which
    values a parser that supports only the long form would miss.
    """
    run = Run(spark, data, output)
    return run.save_table("field_forms", load_graph(run).field_forms())


@cleans_up
def rdf_triples(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    short_forms: bool = False,
) -> DataFrame:
    """Merge all catalog files into one table of distinct triples.

    Node and property elements alternate. With ``short_forms``, attributes and ``rdf:parseType`` are also parsed.
    """
    run = Run(spark, data, output)
    return run.save_table("triples", load_graph(run, short_forms).triples())


@cleans_up
def rdf_custom_query(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    query: GraphQuery = CONTRIBUTORS_AND_SHELVES,
) -> DataFrame:
    """Run a graph query with property paths and optional patterns, and write the result as CSV."""
    run = Run(spark, data, output)
    graph = load_graph(run)
    return run.save_csv(
        "answer", patterns.answer(materialize(graph.triples()), query, graph.prefixes)
    )


@cleans_up
def rdf_query_answers(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Run the saved graph queries and write each result as CSV, with one row per match and no deduplication.

    A value reachable from a book by two paths, such as a subject declared in two files, matches twice. Any node with
    the required fields is treated as a book. Each property path is evaluated once and reused across queries.
    """
    run = Run(spark, data, output)
    graph = load_graph(run)
    triples = materialize(graph.triples())

    def query_field(field: str) -> DataFrame:
        query = GraphQuery(
            ["?book", f"?{field}"],
            [("?book", FIELD_PATHS[field], f"?{field}")],
            distinct=False,
        )
        return patterns.answer(triples, query, graph.prefixes)

    matches = dict(
        zip(
            FIELD_PATHS,
            run_concurrently(
                spark, *[partial(query_field, field) for field in FIELD_PATHS]
            ),
        )
    )

    def save_query_result(name: str) -> DataFrame:
        required, optional = (
            [matches[field] for field in fields] for fields in SAVED_QUERIES[name]
        )
        result = run.save_csv(
            f"answers/{name}", cross_join_per_key(required, optional, "book")
        )
        return result.select(lit(name).alias("query_name"), "*")

    results = run_concurrently(
        spark, *[partial(save_query_result, name) for name in SAVED_QUERIES]
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


@cleans_up
def rdf_vocabulary(
    spark: SparkSession,
    data: Data,
    output: str | None = None,
    *,
    short_forms: bool = False,
) -> DataFrame:
    """List the properties of each node type, using the prefixes declared in the files, to help with writing queries.

    Uses the same graph as ``rdf_triples``, with or without ``short_forms``.
    """
    run = Run(spark, data, output)
    return run.save_table("vocabulary", load_graph(run, short_forms).vocabulary())


@cleans_up
def catalog_refresh_merge(
    spark: SparkSession, data: Data, output: str | None = None
) -> DataFrame:
    """Upsert books from incoming catalog files into the flat catalog.

    An incoming book's rows replace all of its existing rows. The merged table is published atomically as a new
    version of ``catalog``, which can be used as the existing catalog for the next merge.
    """
    run = Run(spark, data, output).require("catalog", "rdf")
    return run.save_table(
        "catalog", catalog.upsert_books(run.catalog(), load_graph(run).flat_catalog())
    )
