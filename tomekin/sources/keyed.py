"""Merge-on-read Parquet tables whose upsert cost scales with the changed rows rather than the table size."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from tomekin.sources import storage
from tomekin.sources.versions import Version, VersionedFolder

# Each change set slows down reads, so they are compacted once this threshold is reached.
MAX_CHANGE_SETS = 16
# Up to this many keys are applied as a scan filter, in IN lists short enough for Spark to push down to Parquet.
MAX_FILTER_KEYS, _KEYS_PER_LIST = 500, 10
# Tombstone column: upserting a row with this set to true deletes its key.
DELETED = "_deleted"

_CHANGE = "change"
_MERGED_CHANGES = "merged-changes"


class KeyedTable:
    """A versioned table stored as a base snapshot plus change sets. Reads return the latest row for each key.

    Upserts are idempotent, so an interrupted job can safely be rerun.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return not self._live

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table. Later upserts do not affect the returned DataFrame.

        If ``only`` is given, return just the rows whose first key column has a match in it. Other rows are not
        shuffled, and for small key sets, predicate pushdown skips row groups that cannot contain the keys.
        """
        if self.is_new():
            return self._spark.createDataFrame([], self._schema).limit(0)
        filter_by_keys = (lambda rows: rows) if only is None else self._narrowing(only)
        base_version, *change_sets = self._live
        rows = filter_by_keys(self._scan(base_version))
        if change_sets:
            changes_df = self._newest_rows(
                [filter_by_keys(self._scan(version)) for version in change_sets]
            )
            rows = changes_df.unionByName(rows.join(changes_df, self._key, "left_anti"))
        return rows.where(~col(DELETED).eqNullSafe(True)).select(self._schema.names)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Atomically insert or replace ``rows``, which must be unique by key, and return the written rows."""
        schema = self._stored_schema if DELETED in rows.columns else self._schema
        new_version = self._publish(rows.to(schema), "" if self.is_new() else _CHANGE)
        self._bound_change_sets()
        return self._scan(new_version).drop(DELETED)

    def compact(self) -> None:
        """Rewrite the table as a single base snapshot, sorted so that each key falls in one row group."""
        self._publish(self.read().orderBy(*self._key), "")

    @cached_property
    def _live(self) -> list[Version]:
        """The base snapshot and subsequent change sets. Listed only once, since the table assumes a single writer."""
        return reduce(_get_retained_versions, self._folder.versions(), [])

    @property
    def _stored_schema(self) -> StructType:
        return StructType(list(self._schema)).add(DELETED, "boolean")

    def _publish(self, rows: DataFrame, tag: str) -> Version:
        previous_versions = self._live
        self._folder.publish(rows.write.parquet, tag)
        self._live = _get_retained_versions(previous_versions, self._folder.published)
        return self._folder.published

    def _bound_change_sets(self) -> None:
        """Merge change sets at ``MAX_CHANGE_SETS``, rewriting the base snapshot only once they reach its size."""
        base_version, *change_sets = self._live
        if len(change_sets) < MAX_CHANGE_SETS:
            return
        if self._bytes(change_sets) < self._bytes([base_version]):
            self._publish(
                self._newest_rows([self._scan(version) for version in change_sets]),
                _MERGED_CHANGES,
            )
        else:
            self.compact()

    def _narrowing(self, only: DataFrame) -> Callable[[DataFrame], DataFrame]:
        key_col = self._key[0]
        keys_df = only.select(key_col).distinct()
        keys = [key for (key,) in keys_df.take(MAX_FILTER_KEYS + 1)]
        if len(keys) > MAX_FILTER_KEYS:
            return lambda rows: rows.join(keys_df, key_col, "left_semi")
        predicates = (
            col(key_col).isin(keys[i : i + _KEYS_PER_LIST])
            for i in range(0, len(keys), _KEYS_PER_LIST)
        )
        key_filter = reduce(or_, predicates, lit(False))
        return lambda rows: rows.where(key_filter)

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(
            storage.size_in_bytes(self._spark, version.location) for version in versions
        )

    def _scan(self, version: Version) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(version.location)

    def _newest_rows(self, scans: Sequence[DataFrame]) -> DataFrame:
        if len(scans) == 1:
            return scans[0]
        versioned_dfs = [
            scan.withColumn("version", lit(i)) for i, scan in enumerate(scans)
        ]
        row_num = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("version"))
        )
        return (
            reduce(DataFrame.union, versioned_dfs)
            .withColumn("age", row_num)
            .where("age = 1")
            .drop("version", "age")
        )


def _get_retained_versions(live: list[Version], version: Version) -> list[Version]:
    """Return the versions that are still needed after ``version`` is written."""
    return [*{_CHANGE: live, _MERGED_CHANGES: live[:1]}.get(version.tag, []), version]
