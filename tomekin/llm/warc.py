"""Read, write and deduplicate WARC archives, storing each payload once and its duplicates as revisit records.

Records are DataFrames with the columns of ``warc_format.SCHEMA``. The original record for each payload is selected by
shuffling only the headers by payload digest. Duplicate payloads are never written, and those of the most skewed digests
are filtered out map-side, before any shuffle.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    format_string,
    least,
    length,
    lit,
    log2,
    lpad,
    md5,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tomekin.functions.building import let
from tomekin.llm import files, tasks, warc_format
from tomekin.llm.skew import SaltedGroups
from tomekin.operators.ranking import first_per_group
from tomekin.sources import storage
from tomekin.sources.scratch import materialize

# Higher levels take up to 3x as long for about 10% smaller output.
GZIP_LEVEL = 3
# Copies of a heavily duplicated record are numbered in blocks of this size to spread the work across tasks.
COPIES_PER_BLOCK = 10_000
# Maximum number of skewed payloads (ranked by total duplicate bytes) whose original record id is broadcast.
MAX_HEAVY_PAYLOADS = 100_000

_ORIGINAL = {
    "record_id": "original_id",
    "url": "original_url",
    "fetched_at": "original_fetched_at",
}


def pages_to_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert each ``page_id, url, html`` row to a response record with the UTF-8 HTML as payload (empty if null).

    Record ids are derived from the content, so they are stable across task retries. Other columns are dropped.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    responses = pages.select(
        col("page_id").cast("long"), "url", lit(fetched_at).alias("fetched_at"), payload
    )
    responses = responses.withColumns(
        {
            "payload_digest": let(sha1("payload"), _hex_to_base32),
            "payload_bytes": length("payload").cast("long"),
        }
    )
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    header_columns = {
        "record_type": lit("response"),
        "record_id": _record_id(
            "page_id", "url", unix_micros("fetched_at"), "payload_digest"
        ),
        "http_head": format_string(header_template, "payload_bytes").cast("binary"),
    }
    return _to_record_schema(responses.withColumns(header_columns))


def deduplicate(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Deduplicate payloads of at least ``min_bytes``, returning one output record per input record.

    Among responses with the same payload, the one with the largest ``page_id`` is kept as the original; nulls sort
    lowest and the record id breaks ties. The other responses, and any extra copies of a repeated record, become
    revisits with new ids. Existing revisits are updated to reference the original, or left unchanged if no response has
    their digest. Columns outside the record schema are dropped. Empty input yields an empty DataFrame.
    """
    records = _to_record_schema(records)
    headers = records.drop("payload")
    headers = materialize(
        headers.groupBy(headers.columns).agg(count("*").alias("copies"))
    )
    block_start = explode(sequence(lit(0), col("copies") - 1, lit(COPIES_PER_BLOCK)))
    blocks = _with_originals(
        headers.withColumn("first_copy", block_start),
        ["page_id", *_ORIGINAL],
        ["first_copy"],
    )
    last_copy = least(col("first_copy") + COPIES_PER_BLOCK, "copies") - 1
    copies = materialize(blocks).withColumn(
        "copy", explode(sequence("first_copy", last_copy))
    )

    is_first = col("copy") == 0
    is_original = is_first & (col("record_id") == col("original.record_id"))
    is_response = col("record_type") == "response"
    is_kept = is_response & (is_original | (col("payload_bytes") < min_bytes))
    new_id = when(is_first & (is_kept | ~is_response), col("record_id")).otherwise(
        _record_id("record_id", "copy")
    )

    join_keys = ["record_id", "payload_digest"]
    skewed_originals = _select_skewed_payload_originals(
        copies.where(is_response & ~is_kept)
    )
    candidates = records.where(is_response).join(
        broadcast(skewed_originals), "payload_digest", "left"
    )
    candidates = candidates.where("keeper is null or keeper = record_id")
    payloads = first_per_group(
        candidates.select(*join_keys, "payload"), join_keys, join_keys
    )
    responses = (
        copies.where(is_kept).join(payloads, join_keys).withColumn("record_id", new_id)
    )
    references = {
        name: when(col("original").isNull(), col(name)).otherwise(
            col("original")[field]
        )
        for field, name in _ORIGINAL.items()
    }
    revisits = copies.where(~is_kept).withColumns(
        {"record_id": new_id, "record_type": lit("revisit"), **references}
    )
    return _to_record_schema(responses).union(
        _to_record_schema(revisits.drop("payload_bytes"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``payload`` from the response with the same digest.

    Adds ``refers_to``, the ``page_id`` of that response; it is null for responses. Unmatched revisits keep their
    nulls. If ``payload`` is not needed, drop it first so that only headers are shuffled. Columns outside the record
    schema are dropped.
    """
    records = records.select(
        [name for name in warc_format.SCHEMA.names if name in records.columns]
    )
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    joined = _with_originals(
        materialize(records), ["page_id", "record_id", *payload_columns], []
    )
    refers_to = when(col("record_type") == "revisit", col("original.page_id"))
    resolved = {name: coalesce(name, col("original")[name]) for name in payload_columns}
    return joined.withColumns({**resolved, "refers_to": refers_to}).select(
        *records.columns, "refers_to"
    )


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one ``part-<n>.warc.gz`` per partition into a new ``folder``, with one gzip member per record.

    Returns the index (``record_id, url, file_name, offset, length``), which is saved last, under ``_index``.
    Partitioning must be deterministic on recomputation, as it is for scans and shuffles by key.
    """
    spark = records.sparkSession
    schema = "record_id string, url string, file_name string, offset long, length long"
    write_partition = partial(
        _write_part, folder=files.create_output_dir(spark, folder)
    )
    index_path = storage.join(folder, "_index", "records")
    tasks.map_batches(
        _to_record_schema(records), write_partition, schema
    ).write.parquet(index_path)
    return spark.read.schema(schema).parquet(index_path)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in a folder, streaming each file.

    Payload digests are recomputed. The read fails on a digest mismatch or a malformed file.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return tasks.map_batches(
        listing.select("path"),
        _read_files,
        from_arrow_schema(warc_format.SCHEMA).toDDL(),
    )


def _with_originals(
    headers: DataFrame, fields: list[str], salt_columns: list[str]
) -> DataFrame:
    """Add ``original``: the maximum struct of ``fields`` over responses with the same digest, or null if none match."""
    keyed = headers.withColumn("digest_key", coalesce("payload_digest", lit("")))
    original = F.max(when(col("record_type") == "response", struct(*fields))).alias(
        "original"
    )
    return SaltedGroups(
        keyed, ["digest_key"], ["record_id", *salt_columns]
    ).with_totals(original)


def _select_skewed_payload_originals(duplicates: DataFrame) -> DataFrame:
    """Return ``payload_digest, keeper`` for up to ``MAX_HEAVY_PAYLOADS`` payloads of responses that become revisits.

    Payloads are bucketed by total duplicate bytes on a log scale (at most 253 buckets) and selected largest first.
    """
    size_bucket = floor(4 * log2(F.sum("payload_bytes"))).alias("level")
    payloads = duplicates.groupBy("payload_digest").agg(
        F.max("original.record_id").alias("keeper"), size_bucket
    )
    payloads = materialize(payloads.dropna())
    remaining = MAX_HEAVY_PAYLOADS
    for bucket, n_payloads in sorted(
        payloads.groupBy("level").count().collect(), reverse=True
    ):
        remaining -= n_payloads
        if remaining < 0:
            return payloads.where(col("level") > bucket).drop("level")
    return payloads.drop("level")


def _to_record_schema(frame: DataFrame) -> DataFrame:
    """Select the columns of the record schema, filling missing ones with nulls."""
    fields = from_arrow_schema(warc_format.SCHEMA).fields
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in fields
        if field.name not in frame.columns
    }
    return frame.withColumns(missing).select(warc_format.SCHEMA.names)


def _hex_to_base32(hexadecimal: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping each group of ten hex digits to eight Base32 digits."""
    groups = (
        lpad(conv(substring(hexadecimal, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(*columns: Column | str) -> Column:
    """Build a name-based UUID URN from the given columns."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write_part(batches: tasks.Batches, folder: str) -> tasks.Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with files.create(folder, file_name) as stream:
        for batch in tasks.slice_by_bytes(chain([first_batch], batches), "payload"):
            offsets, lengths = [], []
            for record in batch.to_pylist():
                offsets.append(stream.tell())
                lengths.append(
                    stream.write(
                        gzip.compress(
                            warc_format.serialize_record(record), GZIP_LEVEL, mtime=0
                        )
                    )
                )
            locations = {
                "file_name": [file_name] * batch.num_rows,
                "offset": offsets,
                "length": lengths,
            }
            yield pa.record_batch(
                {"record_id": batch["record_id"], "url": batch["url"]} | locations
            )


def _read_files(listing: tasks.Batches) -> tasks.Batches:
    records, buffered_bytes = [], 0
    for record in (
        record
        for batch in listing
        for uri in batch["path"].to_pylist()
        for record in _read_file(uri)
    ):
        records.append(record)
        buffered_bytes += (
            len(record["record_id"])
            + len(record["http_head"])
            + record.get("payload_bytes", 0)
        )
        if buffered_bytes >= tasks.SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(records, warc_format.SCHEMA)
            records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, warc_format.SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    with files.open_stream(uri) as stream:
        try:
            yield from warc_format.parse(io.BufferedReader(stream, 2**16))
        except (ValueError, OSError) as error:
            raise warc_format.MalformedArchiveError(f"{uri}: {error}") from error
