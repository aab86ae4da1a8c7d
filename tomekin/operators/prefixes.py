"""Resolve graph query prefixes, which each catalog file may bind to a different namespace."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tomekin.operators.joins import lookup_join
from tomekin.sources.rdf import NAMESPACE_IDENTIFYING_TERMS, Namespaces

# Maximum namespaces per prefix to push down as a scan filter. Above this, an equivalent semi join is used.
MAX_FILTER_NAMESPACES = 10


@dataclass
class Prefixes:
    """Resolve a prefix to its ``given`` namespace, falling back to all its ``prefix, namespace`` rows in ``bindings``.

    Prefixes are looked up lazily, so the number declared in the files does not matter.
    """

    bindings: DataFrame
    given: Namespaces
    _first_namespaces: dict[str, list[str]] = field(default_factory=dict)

    def keep(self, rows: DataFrame, uri: Column, name: str) -> DataFrame:
        """Filter to rows whose ``uri`` matches an expansion of ``name``, given as ``prefix:local`` or ``<uri>``."""
        prefix, _, local_name = name.partition(":")
        if prefix in self.given or name.startswith("<"):
            return self.given.keep(rows, uri, name)
        namespaces = self.bindings.where(col("prefix") == prefix).select("namespace")
        if prefix not in self._first_namespaces:
            self._first_namespaces[prefix] = [
                namespace for (namespace,) in namespaces.take(MAX_FILTER_NAMESPACES + 1)
            ]
        cached_namespaces = self._first_namespaces[prefix]
        if not cached_namespaces and prefix not in NAMESPACE_IDENTIFYING_TERMS:
            return self.given.keep(rows, uri, name)
        if len(cached_namespaces) <= MAX_FILTER_NAMESPACES:
            return rows.where(
                uri.isin([namespace + local_name for namespace in cached_namespaces])
            )
        expanded_uris = namespaces.select(
            concat("namespace", lit(local_name)).alias("_uri")
        )
        return lookup_join(
            rows.withColumn("_uri", uri), expanded_uris, "_uri", "left_semi"
        ).drop("_uri")
