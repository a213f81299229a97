"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input directory. Every stage
except the last preserves its input columns, including any extra ones. Empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import BpeCodec
from riskloom.llm.jobs import (
    CURRICULUM,
    QUALITY,
    read_corpus_table,
    round_trip_checksums,
)
from riskloom.llm.pii import PiiDetector
from riskloom.llm.quality_classifier import QualityClassifier
from riskloom.llm.rows import (
    with_column_evaluated_once,
    pack_row,
    storage_order,
    unpack_row,
)
from riskloom.llm.simhash import SimHash
from riskloom.llm.vocabulary import TokenizerFile
from riskloom.sources.folders import Folder, output_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents below the threshold.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = QualityClassifier().fit(docs, QUALITY.training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY.threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null and empty texts form a single group."""
    return SimHash().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` where the text changed."""
    redacted_df = with_column_evaluated_once(
        pack_row(docs, "text", "n_chars"), "redacted", PiiDetector.fit(docs).redact()
    )
    is_changed = F.col("redacted") != F.col("text")
    n_chars = F.when(is_changed, F.length("redacted")).otherwise(F.col("n_chars"))
    return unpack_row(redacted_df, {"text": F.col("redacted"), "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the source mix, each at most twice, in training order.

    Documents with no words are dropped. Those with a null source are treated as a single source.
    """
    return CURRICULUM.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ``ids``, with checksums of the ids and decoded text.

    Sorting by ``shard`` and ``shard_row`` restores the storage order of the rows. Null text
    produces no ids.
    """
    codec = BpeCodec(TokenizerFile.read(spark))
    encoded_df = docs.select(
        "doc_id", *storage_order(docs), codec.round_trip("text").alias("coded")
    )
    checksums = round_trip_checksums(F.col("coded"))
    return encoded_df.select("doc_id", *checksums, "coded.ids", "shard", "shard_row")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def _load_last_completed_stage(run_folder: Folder) -> tuple[int, DataFrame]:
    """Return the number of stages a previous run completed and the output of the last one."""
    for n_completed, (name, _) in reversed(list(enumerate(STAGES, start=1))):
        if run_folder.has_table(name):
            return n_completed, run_folder.read(name)
    raise FileNotFoundError(f"{run_folder.path} holds no finished stage to resume from")


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under the stage name in a new folder, then read back
    as the next stage's input. The folder is ``output_dir``, defaulting to one on shared storage.

    ``resume_from`` is the output folder of an interrupted run on the same inputs. It is never
    modified, and its completed stages are skipped.
    """
    folder = output_folder(spark, output_dir)
    if folder.entries():
        raise FileExistsError(f"the pipeline needs a new folder, not {folder.path}")
    if resume_from is None:
        n_completed = 0
        docs = read_corpus_table(spark, sf_dir, "documents")
    else:
        n_completed, docs = _load_last_completed_stage(Folder(spark, resume_from))
    for name, stage in STAGES[n_completed:]:
        with scratch_scope():
            docs = folder.store(name, stage(spark, docs, sf_dir))
    return docs
