"""Filter, deduplicate and decontaminate raw documents, then encode them as token ids.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output. No stage truncates long
texts.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tomekin.llm import decontamination, quality, simhash, suffix_dedup
from tomekin.llm.queries import encode_with_digests, repartition_small_scan
from tomekin.sources import scratch, storage
from tomekin.sources.tables import table_location

# Remove repeated passages over 50 words. Prose averages at least 5 bytes per word; the byte threshold allows for 4.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including all null and empty texts.

    Documents with a null language are scored against statistics pooled across languages. Long texts are scored in
    full, and duplicate rows get the same result.
    """
    scored_df = quality.score_quality(
        repartition_small_scan(docs).select("text", "lang", _pack_row())
    )
    return scored_df.where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance at most 2), keeping the row with the smallest id in each group.

    Null and empty texts form one group, and duplicate rows collapse to one. Long texts are hashed over all shingles.
    """
    return simhash.drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage over 50 words that occurs more than once, and update ``n_chars``.

    Shorter passages are treated as quotations and kept, so the next stage can still match them to benchmark items.
    Documents reduced to whitespace are dropped. Unmodified documents pass through, even if their text is null.
    Duplicate rows count as repeats of each other, and long texts get no special handling.
    """
    packed_df = repartition_small_scan(docs).select("doc_id", "text", _pack_row())
    deduped_df = suffix_dedup.remove_repeated_substrings(
        packed_df, PASSAGE_BYTES, PASSAGE_WORDS
    )
    is_unchanged = col("n_removed") == 0
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(n_chars)
        )
    return (
        deduped_df.where(is_unchanged | col("kept_text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept, duplicate rows get the same result, and one match drops a document of any length.
    """
    benchmark_df = spark.read.parquet(table_location(sf_dir, "benchmark"))
    flagged_df = decontamination.find_contamination(
        repartition_small_scan(docs).select("doc_id", "text", _pack_row()), benchmark_df
    )
    return flagged_df.where(~col("contaminated")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text.

    Null texts produce no ids, long texts are not truncated, and duplicate rows are encoded independently.
    """
    return encode_with_digests(repartition_small_scan(docs.select("doc_id", "text")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet for the next to read.

    A stage's scratch tables are deleted when it finishes. Its output is deleted once the next stage's is written.
    """
    docs = spark.read.parquet(table_location(sf_dir, "documents"))
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all(), scratch.discarded_afterwards(spark):
                stage_dir = cleanup_stack.enter_context(
                    storage.temporary_folder(
                        spark, scratch.get_application_folder(spark), name
                    )
                )
                docs = scratch.write_measured(
                    stage(spark, docs, sf_dir), storage.join(stage_dir, "documents")
                ).frame
        return scratch.materialize(final_stage(spark, docs, sf_dir))


def _pack_row() -> Column:
    """Pack all columns into a struct so that an operator's output columns cannot overwrite them."""
    return struct("*").alias("row")
