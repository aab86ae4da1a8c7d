"""RFC 4180 CSV readers and writers that round-trip values losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, regexp_extract, split

from tomekin.functions.text import trim_whitespace
from tomekin.sources import storage
from tomekin.sources.tables import SCHEMAS

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is null and a quoted one is ''. The reader distinguishes them only if nullValue is
# non-empty, so use a sentinel that does not occur in text (U+FFFF is a Unicode noncharacter).
_UNUSED_NULL_TOKEN = "\uffffnull"


def write_csv(frame: DataFrame, location: str, header: bool = True) -> None:
    """Write a directory of UTF-8 CSV files."""
    frame.write.options(**_CSV_OPTIONS, header=header, lineSep="\n").csv(location)


def read_csv(
    spark: SparkSession, location: str, schema: str, header: bool = True
) -> DataFrame:
    """Read CSV files, allowing multiline quoted fields. Values that cannot be parsed as their type become null."""
    options = {
        **_CSV_OPTIONS,
        "header": header,
        "multiLine": True,
        "nullValue": _UNUSED_NULL_TOKEN,
    }
    # By default the reader infers the line separator from the first line break, even one inside quotes.
    # For Spark-written files the separator is known, so set it explicitly.
    if not header and (storage.find_first_data_file(spark, location) or "").startswith(
        "part-"
    ):
        options["lineSep"] = "\n"
    return spark.read.schema(schema).options(**options).csv(location)


def read_catalog_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read the flat catalog: ``book, title, published, language, author, subject``, all as strings."""
    return read_csv(spark, location, SCHEMAS["catalog_rows"])


def write_labels_csv(labels: DataFrame, location: str) -> None:
    """Write ``book_id, subject`` without a header."""
    write_csv(labels.select("book_id", "subject"), location, header=False)


def read_labels_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read ``book_id, subject`` from files written by ``write_labels_csv``."""
    return read_csv(spark, location, SCHEMAS["book_labels"], header=False).fillna(
        {"subject": ""}
    )


def read_label_records(
    spark: SparkSession, location: str, raw: bool = False
) -> DataFrame:
    """Read ``book_id, subject, field`` from headerless label files; the id is null if ``field`` is not an integer.

    With ``raw``, each line is split only at its first comma, and any CSV quoting stays part of the subject.
    """
    if raw:
        fields = split("value", ",", 2)
        records = (
            spark.read.text(location)
            .where("value != ''")
            .select(fields[0], get(fields, 1))
        )
    else:
        records = read_csv(
            spark, location, "field string, subject string", header=False
        )
    labels = records.toDF("field", "subject").fillna("")
    return labels.select(
        col("field").try_cast("bigint").alias("book_id"), "subject", "field"
    )


def read_id_column(spark: SparkSession, location: str) -> DataFrame:
    """Read the first CSV column as ``field`` and parse integer values into ``book_id``.

    No header detection is needed: a header is simply another row with a null ``book_id``.
    """
    fields = read_csv(spark, location, "field string", header=False).fillna("")
    digits = regexp_extract(trim_whitespace(col("field")), r"\A[+-]?[0-9]+\z", 0)
    return fields.withColumn("book_id", digits.try_cast("bigint"))
