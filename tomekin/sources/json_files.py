"""JSON readers and writers for dictionaries, sparse vectors and similarity chunks.

Writers emit one entry per line so that files are splittable. Readers also accept files that contain all entries
as a single-line JSON array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    from_json,
    greatest,
    isnull,
    lit,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from tomekin.functions.ids import id_from_file_name
from tomekin.sources import storage
from tomekin.sources.file_sets import FileSet, file_name
from tomekin.sources.text_files import write_named_files

# Maps the JSON field names of a sparse vector to DataFrame column names.
VECTOR_FIELDS = {
    "size": "vec_size",
    "nnz": "nnz",
    "data": "vec_data",
    "index": "vec_index",
    "default": "vec_default",
}


def write_dictionary_json(dictionary: DataFrame, location: str) -> None:
    """Write ``[word, n, word_id]`` entries."""
    entry_prefix = rtrim(to_json(array("word")), lit("]"))
    dictionary.select(
        concat(concat_ws(",", entry_prefix, "n", "word_id"), lit("]"))
    ).write.text(location)


def read_dictionary_json(spark: SparkSession, location: str) -> DataFrame:
    """Read ``[word, n, word_id]`` entries into columns of the same names. Malformed JSON fails the job."""
    line = col("value")
    json_array = when(line.rlike(r"\A\s*\[\s*[\[\]]"), line).otherwise(
        concat(lit("["), line, lit("]"))
    )
    entries = from_json(json_array, "array<array<string>>", {"mode": "FAILFAST"})
    entry = col("entry")
    return (
        spark.read.text(location)
        .select(explode(entries).alias("entry"))
        .select(
            entry[0].alias("word"),
            entry[1].cast("bigint").alias("n"),
            entry[2].cast("bigint").alias("word_id"),
        )
    )


def write_vectors_json(
    vectors: DataFrame, location: str, file_per_book: bool = False
) -> None:
    """Write one vector per book, either as JSON Lines with a ``book_id`` field or as ``<book_id>.json`` files."""
    fields = [col(column).alias(name) for name, column in VECTOR_FIELDS.items()]
    if file_per_book:
        name = _vector_file_name(col("book_id"))
        content = to_json(struct(*fields))
        write_named_files(
            vectors.select(name.alias("file_name"), content.alias("content")), location
        )
    else:
        vectors.select("book_id", *fields).write.json(location)


def read_vectors_json(
    spark: SparkSession, location: str, element_type: str = "bigint"
) -> DataFrame:
    """Read either layout written by ``write_vectors_json``, parsing values as the SQL type ``element_type``.

    Returns the vector columns plus ``file_name`` and ``problem``, a validation error that is null for valid vectors.
    """
    name = col("_metadata.file_name")
    vectors = spark.read.schema(f"book_id bigint, {_vector_schema(element_type)}").json(
        location
    )
    return _validate_vectors(
        vectors.withColumns(
            {"book_id": coalesce("book_id", id_from_file_name(name)), "file_name": name}
        )
    )


def has_file_per_book(files: FileSet) -> bool:
    """Return whether vectors are stored as ``<book_id>.json`` files. Spark output has none, so it is not listed."""
    if all(
        storage.is_file(files.spark, storage.join(location, "_SUCCESS"))
        for location in files.locations
    ):
        return False
    return not files.listing.where(
        file_name() == _vector_file_name(id_from_file_name(file_name()))
    ).isEmpty()


def read_vector_files(
    files: FileSet, books: DataFrame, element_type: str = "bigint"
) -> DataFrame:
    """Read vectors like ``read_vectors_json``, opening only the ``<book_id>.json`` files of the given ``books``."""
    selected_df = files.read(
        only=books.select(_vector_file_name(col("book_id")).alias("file_name"))
    )
    vector = from_json(
        col("bytes").cast("string"),
        f"{_vector_schema(element_type)}, _corrupt_record string",
    )
    parsed_df = selected_df.select(
        file_name().alias("file_name"), vector.alias("vector")
    )
    well_formed_vector = when(isnull("vector._corrupt_record"), col("vector"))
    fields = [well_formed_vector[name].alias(name) for name in VECTOR_FIELDS]
    return _validate_vectors(
        parsed_df.select(
            id_from_file_name(col("file_name")).alias("book_id"), *fields, "file_name"
        )
    )


def write_similarity_chunks(similarities: DataFrame, location: str) -> None:
    """Write ``[book_a, book_b, sim]`` entries, partitioned into ``chunk=<n>`` directories."""
    fields = concat_ws(
        ",", "book_a", "book_b", coalesce(col("sim").cast("string"), lit("null"))
    )
    entry = concat(lit("["), fields, lit("]"))
    similarities.sortWithinPartitions("chunk").select("chunk", entry).write.partitionBy(
        "chunk"
    ).text(location)


def read_similarity_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read chunk files as ``book_a, book_b, sim, chunk``. ``chunk`` is null unless they are in ``chunk=<n>`` partitions.

    The closing bracket is the record delimiter, so even a single-line file can be split across tasks.
    """
    records = spark.read.option("lineSep", "]").text(location)
    book_a, book_b, sim = (
        split(substring_index("value", "[", -1), ",")[i] for i in range(3)
    )
    return records.where(col("value").contains(",")).select(
        book_a.cast("bigint").alias("book_a"),
        book_b.cast("bigint").alias("book_b"),
        when(~sim.contains("null"), sim.cast("double")).alias("sim"),
        (col("chunk") if "chunk" in records.columns else lit(None))
        .cast("bigint")
        .alias("chunk"),
    )


def _vector_schema(element_type: str) -> str:
    return f"size int, nnz int, data array<{element_type}>, index array<int>, default {element_type}"


def _vector_file_name(book_id: Column) -> Column:
    return concat(book_id.cast("string"), lit(".json"))


def _validate_vectors(vectors: DataFrame) -> DataFrame:
    columns = [vectors[name].alias(column) for name, column in VECTOR_FIELDS.items()]
    derived_columns = {
        "problem": _vector_validation_error(),
        "vec_default": col("vec_default").try_cast("int"),
    }
    return vectors.select("book_id", *columns, "file_name").withColumns(derived_columns)


def _vector_validation_error() -> Column:
    index = col("vec_index")
    data = col("vec_data")
    has_null_field = greatest(*[isnull(column) for column in VECTOR_FIELDS.values()])
    return (
        when(
            has_null_field | exists(index, isnull) | exists(data, isnull),
            "not a sparse vector",
        )
        .when(isnull("book_id"), "no book id")
        .when(col("vec_default") != 0, "absent entries are not 0")
        .when(
            (size(index) != col("nnz")) | (size(data) != col("nnz")), "lengths disagree"
        )
        .when(index != sort_array(array_distinct(index)), "indices do not ascend")
        .when(
            (array_min(index) < 0) | (array_max(index) >= col("vec_size")),
            "index out of range",
        )
    )
