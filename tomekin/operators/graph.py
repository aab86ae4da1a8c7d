"""The catalog graph: the statements of all RDF files, merged by URI, and the standard queries over them."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    sort_array,
    when,
)

from tomekin.operators.joins import cross_join_per_key, lookup_join
from tomekin.operators.prefixes import Prefixes
from tomekin.operators.ranking import first_per_group
from tomekin.sources.rdf import Namespaces, parse_statements
from tomekin.sources.scratch import materialize


@dataclass(frozen=True)
class CatalogGraph:
    """The parsed statements of a set of catalog files, as returned by ``sources.rdf.parse_statements``."""

    statements: DataFrame
    prefixes: Prefixes

    @classmethod
    def from_files(
        cls, files: DataFrame, overrides: Namespaces, short_forms: bool = True
    ) -> "CatalogGraph":
        """Parse the ``.rdf`` files among ``file_path, content`` rows and materialize the result.

        Each file is parsed independently, using its own namespaces except for those set in ``overrides``.
        """
        parsed = materialize(
            parse_statements(
                files.where(col("file_path").endswith(".rdf")), overrides, short_forms
            )
        )
        bindings = parsed.where(col("prefix").isNotNull()).groupBy(
            "prefix", "namespace"
        )
        return cls(
            parsed,
            Prefixes(
                bindings.agg(F.sum("n_declaring").alias("n_declaring")), overrides
            ),
        )

    def unreadable_files(self) -> DataFrame:
        """Return ``file_path, problem`` for the files with malformed XML. They add nothing to the graph."""
        return self.statements.where(col("problem").isNotNull()).select(
            "file_path", "problem"
        )

    def triples(self) -> DataFrame:
        """Return the distinct ``node, predicate, target, is_literal`` rows."""
        triple_rows = self.statements.where(col("node").isNotNull())
        return triple_rows.select(
            "node", "predicate", "target", "is_literal"
        ).distinct()

    def vocabulary(self) -> DataFrame:
        """Return ``node_type, predicate, short_name, n_triples, n_literals, n_nodes``. Untyped nodes get the type ''.

        The short name uses the first prefix of the longest matching namespace declared in any file.
        """
        triples = materialize(self.triples())
        type_triples = self.prefixes.keep(triples, col("predicate"), "rdf:type")
        node_types = type_triples.select(
            "node", col("target").alias("node_type")
        ).distinct()
        with_types = lookup_join(triples, node_types, "node", "left").fillna(
            {"node_type": ""}
        )
        counts = with_types.groupBy("node_type", "predicate").agg(
            count("*").alias("n_triples"),
            count_if("is_literal").alias("n_literals"),
            count_distinct("node").alias("n_nodes"),
        )
        offsets = (
            triples.select("predicate")
            .distinct()
            .selectExpr("*", "explode(sequence(1, length(predicate))) as cut")
        )
        splits = offsets.selectExpr(
            "predicate",
            "left(predicate, cut) as namespace",
            "substr(predicate, cut + 1) as rest",
        )
        matches = splits.join(
            self.prefixes.bindings.where("n_declaring > 0"), "namespace"
        )
        longest = first_per_group(matches, ["predicate"], [length("rest"), "prefix"])
        named = counts.join(
            longest.selectExpr("predicate", "prefix || ':' || rest as short_name"),
            "predicate",
            "left",
        )
        return named.select(
            "node_type", "predicate", "short_name", "n_triples", "n_literals", "n_nodes"
        )

    def subjects(self) -> DataFrame:
        """Return the distinct ``book, subject`` rows, with raw headings and class codes."""
        return self._of_books(self._values("subject"))

    def authors(self) -> DataFrame:
        """Return the distinct ``book, author`` rows, covering every name any file gives to a book's creators."""
        return self._of_books(self._creator_names())

    def required_attributes(self) -> DataFrame:
        """Return all ``book, title, published, language`` combinations for the books that have every field."""
        return cross_join_per_key(
            [*self._titles_and_dates(), self._values("language")], [], "book"
        )

    def flat_catalog(self) -> DataFrame:
        """Return all ``book, title, published, language, author, subject`` combinations; the last three are nullable."""
        optional = [
            self._values("language"),
            self._creator_names(),
            self._values("subject"),
        ]
        return cross_join_per_key(self._titles_and_dates(), optional, "book")

    def file_records(self) -> DataFrame:
        """Return ``book, file_path, titles, languages, subjects`` per book and file, without merging across files."""
        field = col("field")
        agg_exprs = [
            sort_array(collect_set(when(field == name, col("value")))).alias(f"{name}s")
            for name in ("title", "language", "subject")
        ]
        records = (
            self._facts()
            .groupBy("book", "file_path")
            .agg(*agg_exprs, bool_or(field == "ebook").alias("is_book"))
        )
        return records.where("is_book").drop("is_book")

    def field_forms(self) -> DataFrame:
        """Return the distinct ``book, field, value, form`` rows: each book's values and how its files serialize them."""
        facts = materialize(self._facts().drop("file_path").distinct())
        field = col("field")
        names = facts.where(field == "name").select(
            col("book").alias("creator"), "value", "form"
        )
        creators = facts.where(field == "creator").select(
            "book", col("value").alias("creator")
        )
        authors = (
            lookup_join(creators, names, "creator")
            .withColumn("field", lit("author"))
            .drop("creator")
        )
        values = facts.where(~field.isin("ebook", "creator", "name")).unionByName(
            authors.distinct()
        )
        return lookup_join(
            values, facts.where(field == "ebook").select("book"), "book", "left_semi"
        )

    def _facts(self) -> DataFrame:
        """Return ``file_path, book, field, value, form`` for the statements that map to catalog fields."""
        is_literal = col("is_literal")
        is_resource = ~col("is_literal")
        name = col("name")
        parent_name = col("parent_name")
        is_nested_value = is_literal & (name == "rdf:value")
        field = (
            when(col("type_name") == "lib:ebook", "ebook")
            .when(is_resource & (name == "dcterms:creator"), "creator")
            .when(is_literal & (name == "lib:name"), "name")
            .when(is_literal & (name == "dcterms:title"), "title")
            .when(is_literal & (name == "dcterms:issued"), "published")
            .when(is_nested_value & (parent_name == "dcterms:language"), "language")
            .when(is_nested_value & (parent_name == "dcterms:subject"), "subject")
        )
        entity = when(is_nested_value, col("parent")).otherwise(col("node"))
        facts = self.statements.select(
            "file_path",
            entity.alias("book"),
            field.alias("field"),
            col("target").alias("value"),
            "form",
        )
        return facts.where(col("field").isNotNull())

    @cached_property
    def _pooled_facts(self) -> DataFrame:
        """Facts deduplicated across files and serialization forms."""
        return materialize(self._facts().drop("file_path", "form").distinct())

    def _values(self, field: str) -> DataFrame:
        return self._pooled_facts.where(col("field") == field).select(
            "book", col("value").alias(field)
        )

    def _of_books(self, values: DataFrame) -> DataFrame:
        return lookup_join(
            values, self._values("ebook").select("book"), "book", "left_semi"
        )

    def _titles_and_dates(self) -> list[DataFrame]:
        return [
            self._values("ebook").select("book"),
            self._values("title"),
            self._values("published"),
        ]

    def _creator_names(self) -> DataFrame:
        names = self._values("name").toDF("creator", "author")
        return (
            lookup_join(self._values("creator"), names, "creator")
            .select("book", "author")
            .distinct()
        )
