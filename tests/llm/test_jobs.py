"""Integration tests for the corpus jobs and pipeline against stored tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.cli import build_parser, resolve_job_options
from riskloom.llm import jobs, jobs_sql
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.operators.reshape import create_local_df
from riskloom.sources.folders import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns
from tests.llm.test_pii import reference_spans
from tests.support import assert_same_rows, modification_times, pair_counting_auc


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, corpus_dir) -> dict[int, str]:
    return dict(
        jobs.read_corpus_table(spark, corpus_dir, "documents")[
            "doc_id", "text"
        ].collect()
    )


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (jobs.quality_rules, jobs_sql.QUALITY_RULES_SQL, "documents"),
        (jobs.embedding_groups, jobs_sql.EMBEDDING_GROUPS_SQL, "embeddings"),
    ],
    ids=["quality_rules", "embedding_groups"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql, table):
    expected = (
        duckdb.connect().read_parquet(f"{corpus_dir}/{table}.parquet").query(table, sql)
    )
    result = job(spark, corpus_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("job", "screening", "floor"),
    [
        (jobs.quality_scores, jobs.QUALITY, 0.97),
        (jobs.toxicity_scores, jobs.TOXICITY, 0.88),
    ],
)
def test_held_out_auc_and_accuracy_meet_thresholds(
    spark, corpus_dir, job, screening, floor
):
    labels = jobs.read_corpus_table(spark, corpus_dir, "labels")
    rows = job(spark, corpus_dir).join(labels, "doc_id").collect()
    for row in rows:
        fold = zlib.crc32(str(row.doc_id).encode()) % screening.n_folds
        assert row.held_out == (fold == screening.held_out_fold)
    held_out = [row for row in rows if row.held_out]
    assert (
        pair_counting_auc((row[screening.label], row.score) for row in held_out)
        >= floor
    )
    assert np.mean([row.predicted == row[screening.label] for row in held_out]) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, folder):
    original = Folder(spark, str(data_root / "sf0.001"))
    flipped = F.when(jobs.QUALITY.held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    folder.write("documents.parquet", original.read("documents.parquet").repartition(3))
    folder.write(
        "labels.parquet", original.read("labels.parquet").withColumn("quality", flipped)
    )
    classifier = QualityClassifier(steps=30)
    before, after = (
        jobs.quality_scores(spark, inputs.path, classifier)
        for inputs in (original, folder)
    )
    assert_same_rows(before.collect(), after.collect())


def test_token_checksums_match_reference_tokenizer(spark, corpus_dir, texts, library):
    offset = 0
    expected_store = []
    expected_round_trips = []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected_store.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(ids.tobytes() + bytes(4)))
        )
        checksums = [
            hashlib.sha256(part).hexdigest() for part in (ids.tobytes(), text.encode())
        ]
        expected_round_trips.append((doc_id, len(ids), *checksums))
        offset += len(ids) + 1
    assert_same_rows(jobs.token_store(spark, corpus_dir).collect(), expected_store)
    assert_same_rows(
        jobs.bpe_round_trip(spark, corpus_dir).collect(), expected_round_trips
    )


def test_pii_report_matches_reference_spans(spark, corpus_dir, texts):
    report = jobs.personal_data(spark, corpus_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        base_spans = reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in base_spans]
        counts = Counter(kind for kind, *_ in base_spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row.spans.split(",")[: len(span_strings)] == span_strings
        if not any(map(str.isdigit, texts[row.doc_id])):
            assert row.spans == ""


def test_url_job_applies_blocklist(spark, corpus_dir, folder):
    pages = folder.store(
        "pages.parquet", jobs.read_corpus_table(spark, corpus_dir, "pages")
    )
    folder.write(
        "blocked_urls.parquet",
        pages.filter(F.col("url").contains(".org/")).select("url"),
    )
    verdicts = jobs.url_verdicts(spark, folder.path).filter(F.isnull("rule")).collect()
    tld_verdicts = {(row.host[-3:], row.verdict) for row in verdicts}
    assert tld_verdicts == {("org", "block"), ("net", "allow")}


def test_job_settings_are_exposed_as_cli_options():
    args = build_parser([jobs]).parse_args(
        ["simhash_groups", "in", "--simhash-radius", "3"]
    )
    assert resolve_job_options(args, [jobs])["simhash"].radius == 3


def test_pipeline_applies_every_stage(spark, corpus_dir, folder, texts, library):
    encoded = corpus_pipeline.run_pipeline(spark, corpus_dir, folder.path).collect()
    filtered, deduped, redacted, mixed = (
        duckdb.sql(f"FROM '{folder.path_of(name)}/part-*.parquet'").fetchall()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels = jobs.read_corpus_table(spark, corpus_dir, "labels").collect()
    retained_ids = {row[0] for row in filtered}
    assert (
        np.mean([row.quality == (row.doc_id in retained_ids) for row in labels]) >= 0.97
    )
    assert set(deduped) < set(filtered) and len({row[1] for row in deduped}) == len(
        deduped
    )
    assert sorted(row[0] for row in redacted) == sorted(row[0] for row in deduped)
    assert any(reference_spans(row[1]) for row in deduped)
    assert all(
        not reference_spans(row[1]) and row[4] == len(row[1]) for row in redacted
    )
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}

    encoded.sort(key=lambda row: (row.shard, row.shard_row))
    decoded = [
        library.decode(np.frombuffer(row.ids, "<u4").tolist()) for row in encoded
    ]
    assert decoded == [row[1] for row in mixed]


def test_interrupted_pipeline_resumes_after_last_completed_stage(spark, folder):
    stopped = folder / "stopped"
    resumed = folder / "resumed"
    stopped.write_bytes("bpe_encoding/part-00000.parquet", b"cut short")
    with pytest.raises(FileNotFoundError, match="no finished stage"):
        corpus_pipeline.run_pipeline(
            spark, folder.path, resumed.path, resume_from=stopped.path
        )

    stopped.write(
        "source_mixing", documents(spark, [(n, prose(n), "a") for n in (1, 2, 2)])
    )
    mtimes_before = modification_times(stopped.path)
    encoded = corpus_pipeline.run_pipeline(
        spark, folder.path, resumed.path, resume_from=stopped.path
    )
    assert sorted(row.doc_id for row in encoded.collect()) == [1, 2, 2]
    assert (
        resumed.entries() == ["bpe_encoding"]
        and modification_times(stopped.path) == mtimes_before
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, folder, rows):
    null_length_docs = documents(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    docs = with_conflicting_columns(null_length_docs)
    folder.write(
        "labels.parquet",
        create_local_df(spark, [(1, None)], "doc_id bigint, quality int"),
    )
    *intermediate_dfs, encoded_df = (
        stage(spark, docs, folder.path) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    n_filtered, n_deduped, n_redacted, n_mixed = (
        len(df.collect()) for df in intermediate_dfs
    )
    assert n_filtered == n_redacted == len(encoded_df.collect()) == len(rows)
    assert (n_deduped, n_mixed > 0) == ((9, True) if rows else (0, False))
