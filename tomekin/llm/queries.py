"""Queries that run each operator with production settings on a full table from a directory of Parquet tables.

Most queries return a report with one row per document, page or vector, with digests in place of texts and token ids.
Intermediate files go to ``output``, which defaults to a scratch directory that lasts as long as the application.
"""

import hashlib
import os
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
)

from tomekin.errors import MissingInputError
from tomekin.functions.building import array_literal, long_array
from tomekin.llm import (
    bpe,
    clustering,
    decontamination,
    divergence,
    language_id,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    url_filter,
    warc,
)
from tomekin.llm.text_statistics import STATISTICS
from tomekin.llm.url_filter import UrlRule
from tomekin.operators.joins import lookup_join
from tomekin.sources import scratch, storage
from tomekin.sources.tables import table_location

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
END_ID = 1
SHARDS = range(64)
EMBEDDING_DIMENSIONS = 64
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# A single file up to this size is often one row group, which only one task can read.
SMALL_FILE_BYTES = 128 * 2**20


def suffix_array_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result for each document."""
    deduped = suffix_dedup.remove_repeated_substrings(
        read_table(spark, tables, "documents", "doc_id", "text"), min_bytes=400
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_revisits(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    fetched_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, then read back and report every record.

    The table has no timestamps, so all records use ``fetched_at``. Runs with the same value write identical records.
    """
    output_dir = output or scratch.new_scratch_folder(spark, "archives")
    records = warc.pages_to_records(
        read_table(spark, tables, "pages", "page_id", "url", "html"), fetched_at
    )
    warc.write_archives(warc.deduplicate(records, min_bytes=0), output_dir)
    resolved = warc.resolve_revisits(
        warc.read_archives(spark, output_dir).drop("payload", "http_head")
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed ``TOKEN_LIMIT``."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    counts = token_counts.count_tokens(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def url_verdicts(
    spark: SparkSession, tables: str, suffix_list: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES`` and host reputation derived from labelled pages.

    For a real crawl, set ``suffix_list`` to the path of a copy of the Public Suffix List.
    """
    pages = spark.read.parquet(table_location(tables, "pages")).select("page_id", "url")
    url_labels = label_pages(
        pages, spark.read.parquet(table_location(tables, "labels"))
    )
    suffixes = url_filter.read_suffix_list(spark, suffix_list) if suffix_list else None
    return url_filter.classify_urls(
        pages, url_labels, URL_RULES, suffixes=suffixes
    ).drop("url")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text statistics, its distances, and whether it passes the quality filter."""
    scored = quality.score_quality(
        read_table(spark, tables, "documents", "doc_id", "text", "lang")
    )
    return scored.select(
        "doc_id", *STATISTICS, "base_failed", "kept", "char_distance", "word_distance"
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return encode_with_digests(
        read_table(spark, tables, "documents", "doc_id", "text"), tokenizers
    ).drop("token_ids")


def range_coded_tokens(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read them back and report each document's offset and checksum."""
    output_dir = output or scratch.new_scratch_folder(spark, "tokens")
    docs = spark.read.parquet(table_location(tables, "documents"))
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers), END_ID
    )
    stored = token_files.read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    contamination = decontamination.find_contamination(
        docs, spark.read.parquet(table_location(tables, "benchmark"))
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def simhash_near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, tables, "documents", "doc_id", "text")
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def lookup_table_shards(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the documents to ``SHARDS``, then read them back and report each one's slot, shard and size."""
    docs = spark.read.parquet(table_location(tables, "documents"))
    stored = sharding.write_shards(
        docs, output or scratch.new_scratch_folder(spark, "shards"), SHARDS
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return stored.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    docs = read_table(spark, tables, "documents", "text", "lang", "source")
    return divergence.audit_sources(docs, min_docs=3, top_terms=200, smoothing=1)


def centroid_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with its squared distance, inertias and centroid digest."""
    embeddings = spark.read.parquet(table_location(tables, "embeddings"))
    clusters = clustering.cluster_vectors(
        embeddings, EMBEDDING_DIMENSIONS, k=8, rounds=10, scale=1024, seed=3
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clusters.centroids
    ]
    return clusters.assignments.withColumns(
        {
            "cluster_inertia": long_array(clusters.inertias)[col("cluster")],
            "inertia": lit(sum(clusters.inertias)).cast("long"),
            "centroid_sha256": array_literal(digests, "array<string>")[col("cluster")],
        }
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, tables, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", held_out
    )
    model = language_id.fit_languages(docs.where("not held_out"))
    preds = language_id.identify_languages(docs.drop("lang"), model)
    return preds.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_size("lang_shares").alias("n_languages"),
    )


def encode_with_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize each document and return ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and packed ``token_ids``."""
    encoded = bpe.encode(
        docs,
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers),
        packed=True,
        decoded=True,
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, "token_ids")


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url, bad`` for pages whose path ends in a labelled document id. ``bad`` means low quality or toxic."""
    path_id = regexp_extract(
        url_filter.extract_path(col("url")), r"/([0-9]+)(?:\.[a-z]+|/)?\z", 1
    )
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    keyed_pages = pages.select("url", path_id.try_cast("long").alias("doc_id")).dropna(
        subset="doc_id"
    )
    return lookup_join(
        keyed_pages, labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad")), "doc_id"
    ).drop("doc_id")


def read_table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a table, repartitioning a single small file to parallelize expensive per-row work."""
    return repartition_small_scan(
        spark.read.parquet(table_location(tables, name)).select(*columns)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it reads a single small file; otherwise return it without a shuffle."""
    spark = df.sparkSession
    input_files = df.inputFiles()
    if (
        len(input_files) == 1
        and storage.size_in_bytes(spark, unquote(input_files[0])) <= SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)
