"""Small test corpora. All texts, addresses and low-quality samples are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import as_tuples

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
DOCUMENTS_WITH_LANG_SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("lang", pa.string()))
DOCUMENTS_WITH_SOURCE_SCHEMA = DOCUMENTS_WITH_LANG_SCHEMA.append(
    pa.field("source", pa.string())
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "id_hash",
    "text_hash",
    "document",
    "row",
    "page",
    "salt",
    "count",
    "words",
    "start",
    "tie",
    "a.b",
    "c`d",
]

_FUNCTION_WORDS = "the of and to in is that it was for".split()
_SYLLABLES = "ka lo mi ne ru sa ti vo wen dor ash el".split()


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences from English function words and synthetic words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else synthetic_word
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "it's  we'll \n\n  they'RE 'tis ''s 1984, 3.14; (a)b!?  ",
    "İstanbul ΟΔΟΣ Straße ǅ K Å cafe\u0301 \u0301alone é.è, à b",
    "no\u00a0break\u2003em\u3000wide\u0085next\x1cfile \u200b zero \x00 nul",
    "漢字かな交じり文。한국어 😀👩‍👩‍👧 ٣ Ⅷ ½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| <|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!! ......... hahahahahahaha",
    "same line\nsame line\r\n\n \n \nsame line\n# * $ % & | < >",
]
# Edge-case texts, a long text, a duplicate row, a duplicate id with different texts, and null and boundary ids.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, prose(20, 30_000)),
    (21, prose(21, 150)),
    (21, prose(21, 150)),
    (22, prose(22, 90)),
    (22, prose(23, 90)),
    (None, prose(24, 90)),
    (None, None),
    (-(2**63), prose(25, 40)),
    (2**63 - 1, prose(26, 40)),
]


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, adding the ``CONFLICTING_COLUMN_NAMES`` columns, each set to its own name."""
    return spark.createDataFrame(table(rows, schema)).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, asserting that the columns added by ``frame`` are preserved."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    arrow_table = df.toArrow()
    assert all(
        set(arrow_table[name].to_pylist()) <= {name}
        for name in CONFLICTING_COLUMN_NAMES
    )
    return as_tuples(arrow_table.select(columns))


def read(folder: str, table_name: str, schema: pa.Schema) -> list[tuple]:
    return as_tuples(
        pq.read_table(Path(folder, f"{table_name}.parquet"), columns=schema.names)
    )
