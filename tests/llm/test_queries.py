"""End-to-end tests for the queries and pipeline on the smallest sample, a synthetic corpus and empty tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, length, lit, spark_partition_id, when

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    DOCUMENTS_WITH_SOURCE_SCHEMA,
    DOCUMENTS_WITH_LANG_SCHEMA,
    EDGE_CASE_DOCS,
    PAGES_SCHEMA,
    collect,
    frame,
    prose,
    read,
    table,
)
from tests.support.compare import assert_rows
from tests.support.tables import as_tuples
from tomekin.llm import queries, queries_sql, sharding
from tomekin.llm.skew import SaltedGroups
from tomekin.sources.scratch import materialize

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
SCHEMAS = {
    "documents": DOCUMENTS_WITH_SOURCE_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def expected_rows(query_name: str, folder: str) -> list[tuple]:
    """Compute the leading columns of a query's result using the reference implementations."""
    docs = read(folder, "documents", DOCUMENTS_SCHEMA)
    pages = read(folder, "pages", PAGES_SCHEMA)
    match query_name:
        case "suffix_array_dedup":
            return [
                (*row[:-1], plain.sha256(row[-1]))
                for row in plain.remove_repeated_spans(docs, 400)
            ]
        case "warc_revisits":
            return plain.build_warc_report(pages)
        case "document_token_counts":
            counts = [
                (
                    n,
                    len((text or "").encode()),
                    len(plain.encode_text(text, plain.BYTE_BPE)),
                )
                for n, text in docs
            ]
            return [(*row, row[-1] > 512) for row in counts]
        case "url_verdicts":
            return [
                (page_id, *plain.parse_and_match_url(url, queries.URL_RULES)[:3])
                for page_id, url, _ in pages
            ]
        case "quality_rules":
            verdicts = plain.evaluate_quality(
                read(folder, "documents", DOCUMENTS_WITH_LANG_SCHEMA)
            )
            return [
                (doc_id, *plain.base_statistics(text), *verdict)
                for (doc_id, text), verdict in zip(docs, verdicts)
            ]
        case "bpe_round_trip":
            return [(doc_id, *plain.round_trip(text)) for doc_id, text in docs]
        case "range_coded_tokens":
            return plain.token_stream(docs)
        case "benchmark_decontamination":
            return [
                (
                    doc_id,
                    n_words,
                    len(hits),
                    len(items),
                    plain.sha256(",".join(items).encode()),
                    bool(hits),
                )
                for doc_id, n_words, hits, items in plain.contamination(
                    docs, read(folder, "benchmark", BENCHMARK_SCHEMA)
                )
            ]
        case "simhash_near_dedup":
            return [
                (doc_id, f"{bits:016x}", group)
                for doc_id, bits, group in plain.near_duplicates(docs)
            ]
        case "lookup_table_shards":
            slot_table = sharding.build_slot_table(queries.SHARDS)
            hashes = np.array(
                [
                    xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
                    for doc_id, _ in docs
                ],
                np.uint64,
            )
            slots = (hashes.view(np.int64) % len(slot_table)).tolist()
            return [
                (n, slot, slot_table[slot], len((text or "").encode()))
                for (n, text), slot in zip(docs, slots)
            ]
        case "source_divergence":
            return plain.source_audit(
                read(folder, "documents", DOCUMENTS_WITH_SOURCE_SCHEMA)
            )
        case "centroid_clusters":
            (rows, centroids), inertias = (
                plain.k_means(read(folder, "embeddings", EMBEDDINGS_SCHEMA)),
                Counter(),
            )
            for _, cluster, distance in rows:
                inertias[cluster] += distance
            digests = [
                plain.sha256(",".join(map(str, centroid)).encode())
                for centroid in centroids
            ]
            return [
                (*row, inertias[row[1]], inertias.total(), digests[row[1]])
                for row in rows
            ]
        case "document_languages":
            return [
                (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
                for doc_id, _ in docs
            ]


QUERIES = [
    queries.suffix_array_dedup,
    queries.warc_revisits,
    queries.document_token_counts,
    queries.url_verdicts,
    queries.quality_rules,
    queries.bpe_round_trip,
    queries.range_coded_tokens,
    queries.benchmark_decontamination,
    queries.simhash_near_dedup,
    queries.lookup_table_shards,
    queries.source_divergence,
    queries.centroid_clusters,
    queries.document_languages,
]


def write_folder(folder, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(table(tables.get(name, []), schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_match_reference(spark, sample_tables, query):
    result_df = query(spark, sample_tables)
    expected = expected_rows(query.__name__, sample_tables)
    assert_rows(
        result_df.select(result_df.columns[: len(expected[0])]),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "name", ["warc_revisits", "benchmark_decontamination", "source_divergence"]
)
def test_results_match_duckdb_sql(spark, larger_tables, name):
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{larger_tables}/{view}.parquet").create_view(view)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    result_df = getattr(queries, name)(spark, larger_tables)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, as_tuples(expected))


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_folder(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_decontamination, queries.lookup_table_shards]
)
def test_decontamination_and_sharding_plans_have_no_python_operators(
    spark, sample_tables, monkeypatch, capsys, query
):
    def explain_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_tables).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|InArrow|InPandas|ExistingRDD", plans
    )


def test_host_reputation_matches_reference_posterior(spark, tmp_path):
    # Synthetic crawl with (bad, good) page counts per host.
    crawl = {f"h{n}.spam.com.tr": (12, n) for n in range(4)}
    crawl |= {f"h{n % 3}.good{n // 3}.org": (n % 4, 9) for n in range(12)}
    crawl |= {
        "new.spam.com.tr": (0, 0),
        "shop.com.tr": (1, 14),
        "new.shop.com.tr": (0, 0),
        "x.good0.org": (30, 1),
    }
    outcomes = [
        (host, i < n_bad)
        for host, (n_bad, n_good) in crawl.items()
        for i in range(n_bad + n_good)
    ]
    urls = [f"http://{host}/{doc_id}" for doc_id, (host, _) in enumerate(outcomes)] + [
        f"http://{h}/" for h in crawl
    ]
    labels = [
        (doc_id, int(not is_bad), 0) for doc_id, (_, is_bad) in enumerate(outcomes)
    ]
    folder = write_folder(
        tmp_path,
        pages=[(page_id, url, "") for page_id, url in enumerate(urls)],
        labels=labels,
    )
    (tmp_path / "suffixes.dat").write_text("// A comment\n\ntr\ncom.tr\n")

    results = queries.url_verdicts(
        spark, folder, str(tmp_path / "suffixes.dat")
    ).collect()
    posteriors = plain.host_posteriors(set(crawl), outcomes, {"com.tr"})
    lower_bounds = {
        host: np.quantile(np.random.default_rng(0).beta(*params, 10**5), 0.05)
        for host, params in posteriors.items()
    }
    for page in results:
        assert page.bad_rate == pytest.approx(
            posteriors[page.host][0] / sum(posteriors[page.host])
        )
        assert page.bad_rate_low == pytest.approx(lower_bounds[page.host], abs=0.005)
        assert page.verdict == ("block" if lower_bounds[page.host] > 0.5 else "allow")
    blocked = {page.host for page in results if page.verdict == "block"}
    assert (
        len(results) == len(urls)
        and {"h0.spam.com.tr", "x.good0.org"} <= blocked
        and "shop.com.tr" not in blocked
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # Synthetic corpus: clean prose, junk, duplicates, a shared passage of 51 short words and two benchmark leaks.
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(100, 120)}
    passage = " ".join(word[:4] for word in prose(1, 51).split())
    benchmark_item = prose(2, 45)
    injected = {
        1: None,
        2: prose(3, 200).upper(),
        200: clean[100],
        201: clean[101].replace(" the ", "  The ", 1),
    }
    injected |= {
        300: prose(4, 60) + "\n" + passage,
        301: passage + " " + prose(5, 60),
        302: passage,
    }
    injected |= {
        400: f"{prose(6, 50)} {benchmark_item}",
        401: f"{benchmark_item}\n{prose(7, 50)}",
    }
    assert len(benchmark_item) > corpus_pipeline.PASSAGE_BYTES
    folder = write_folder(tmp_path, benchmark=[(1, benchmark_item)])
    df = frame(
        spark,
        [(*doc, "xx") for doc in (clean | injected).items()],
        DOCUMENTS_WITH_LANG_SCHEMA,
    )
    df = df.withColumns(
        {"n_chars": length("text").cast("long"), "kept": lit(0), "n_words": lit("own")}
    )

    texts, expected_dtypes = clean | injected, df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(1, 2), (200, 201), (302,), (400, 401)]
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            texts |= {
                doc_id: texts[doc_id].replace(passage, "") for doc_id in (300, 301)
            }
        df = materialize(stage(spark, df, folder))
        assert df.dtypes == expected_dtypes
        assert_rows(
            collect(df, "doc_id", "text", "n_chars"),
            [(n, text, len(text)) for n, text in texts.items()],
        )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, df, folder).drop("token_ids")
    assert_rows(
        encoded_df,
        [(doc_id, *plain.round_trip(text)) for doc_id, text in texts.items()],
    )


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    folder = write_folder(tmp_path, benchmark=[(1, "two words"), (None, None)])
    rows = [(*doc, None) for doc in EDGE_CASE_DOCS]
    df = frame(spark, rows, DOCUMENTS_WITH_LANG_SCHEMA)
    n_passing = sum(passed for passed, *_ in plain.evaluate_quality(rows))
    n_groups = len({plain.fingerprint(text) for _, text in EDGE_CASE_DOCS})
    row_counts = [
        len(stage(spark, df, folder).collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [
        n_passing,
        n_groups,
        len(EDGE_CASE_DOCS) - 2,
        len(EDGE_CASE_DOCS) - 1,
        len(EDGE_CASE_DOCS),
    ]


def test_labels_are_joined_on_doc_id_in_url_path(spark):
    urls = [
        "x://h/en/7.html?p=8",
        "x://h/en/8/",
        "x://h/en/9",
        "x://h/en/" + "9" * 30,
        "x://h/7/a",
        None,
    ]
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    labels_df = spark.createDataFrame(
        table(
            [(7, 1, 0), (8, 1, 0), (8, None, 1), (9, None, None), (None, 0, 1)],
            LABELS_SCHEMA,
        )
    )
    assert_rows(
        queries.label_pages(pages_df, labels_df), zip(urls, [False, True, None])
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(-1)
    )
    totals_df = SaltedGroups(df.hint("merge"), ["key"], ["id"]).with_totals(
        count("*").alias("n")
    )
    hot_key_rows = (
        totals_df.withColumn("task", spark_partition_id()).toPandas().query("key == -1")
    )
    assert set(hot_key_rows.n) == {1000} and hot_key_rows.task.nunique() > 1
