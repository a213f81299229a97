"""Corpus jobs. Each applies one operator, with its production settings, to an entire table.

The input directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``) and
``embeddings`` (``vec_id``, ``embedding``, ``label``). The jobs return compact reports; the
operators themselves return texts, spans and ids.

Jobs that train a model accept a ``model_dir``. The first run saves the model there, and later runs
load it without retraining, so they do not need labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import BpeCodec, token_count
from riskloom.llm.curriculum import Curriculum
from riskloom.llm.embedding_dedup import EmbeddingDedup
from riskloom.llm.labelled import in_fold
from riskloom.llm.pii import PiiDetector
from riskloom.llm.quality_classifier import QualityClassifier, QualityModel
from riskloom.llm.quality_rules import STATISTICS, QualityRules
from riskloom.llm.rows import with_column_evaluated_once
from riskloom.llm.saved_models import load_or_fit
from riskloom.llm.simhash import SimHash
from riskloom.llm.token_shards import TokenStore
from riskloom.llm.toxicity import ToxicityClassifier, ToxicityModel
from riskloom.llm.url_filter import UrlRule, UrlFilter
from riskloom.llm.vocabulary import TokenizerFile
from riskloom.sources.folders import Folder, output_folder


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return Folder(spark, folder).read(f"{table}.parquet")


@dataclass(frozen=True)
class ScreeningConfig:
    """A classifier's target column in ``labels``, held-out fold and decision threshold."""

    label: str
    held_out_fold: int
    n_folds: int
    threshold: float

    def held_out(self) -> Column:
        return in_fold(self.held_out_fold, self.n_folds)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def report(self, docs: DataFrame, score: Column) -> DataFrame:
        scored_df = docs.select(
            "doc_id", self.held_out().alias("held_out"), score.alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


QUALITY = ScreeningConfig("quality", held_out_fold=0, n_folds=5, threshold=0.3)
TOXICITY = ScreeningConfig("toxic", held_out_fold=1, n_folds=3, threshold=0.7)

URL_FILTER = UrlFilter(
    (
        UrlRule("allow", "com"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("block", "net", "/es/"),
        UrlRule("block", "net", "/fr/"),
    )
)

# Overall weights of 5, 2 and 1: high-weight sources decay, and low-weight sources ramp up late.
CURRICULUM = Curriculum(
    rotation=((6, 5, 4), (2, 2), (0, 0.5, 3)), budget=1.5, max_epochs=2
)


def quality_rules(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Check each document against the length, repetition and per-source boilerplate rules."""
    checked_df = rules.apply(read_corpus_table(spark, data_dir, "documents"))
    removal_cols = ("n_removed_lines", "n_removed_words", "depleted")
    return checked_df.select(
        "doc_id", *STATISTICS, "base_failed", "kept", *removal_cols
    )


def simhash_groups(
    spark: SparkSession, data_dir: str, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return simhash.groups(read_corpus_table(spark, data_dir, "documents"))


def build_url_report(
    pages: DataFrame, listed: DataFrame, urls: UrlFilter = URL_FILTER
) -> DataFrame:
    """Return each page's allow/block decision and the rule or blocklist lookup that produced it."""
    return urls.apply(pages.select("page_id", "url"), listed).drop("url")


def url_verdicts(
    spark: SparkSession, data_dir: str, urls: UrlFilter = URL_FILTER
) -> DataFrame:
    """Allow or block each page using the URL rules and the ``url`` column of ``blocked_urls``."""
    pages, blocklist = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "blocked_urls")
    )
    return build_url_report(pages, blocklist, urls)


def embedding_groups(
    spark: SparkSession, data_dir: str, dedup: EmbeddingDedup = EmbeddingDedup()
) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark each group's smallest id as kept."""
    return dedup.groups(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    classifier: ToxicityClassifier = ToxicityClassifier(),
    screening: ScreeningConfig = TOXICITY,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def fit() -> ToxicityModel:
        return classifier.fit(docs, screening.training_labels(spark, data_dir))

    return screening.report(
        docs, load_or_fit(spark, model_dir, ToxicityModel, fit).score("text")
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, read them back, and checksum each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.read(spark, tokenizer_file)
    store = TokenStore.write(
        docs, output_folder(spark, output_dir) / "tokens", tokenizer
    )
    return store.documents().select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, curriculum: Curriculum = CURRICULUM
) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    plan_df = curriculum.plan(read_corpus_table(spark, data_dir, "documents"))
    first_position = F.get("positions", 0).alias("first_position")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and checksum both the ids and the decoded text."""
    codec = BpeCodec(TokenizerFile.read(spark, tokenizer_file))
    docs = read_corpus_table(spark, data_dir, "documents")
    round_trip_df = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    return round_trip_df.select("doc_id", *round_trip_checksums(F.col("coded")))


def round_trip_checksums(round_trip: Column) -> list[Column]:
    return [
        token_count(round_trip["ids"]).alias("n_tokens"),
        F.sha2(round_trip["ids"], 256).alias("ids_sha256"),
        F.sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    ]


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    classifier: QualityClassifier = QualityClassifier(),
    screening: ScreeningConfig = QUALITY,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each document for quality with a model trained without the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def fit() -> QualityModel:
        return classifier.fit(docs, screening.training_labels(spark, data_dir))

    return screening.report(
        docs, load_or_fit(spark, model_dir, QualityModel, fit).score("text")
    )


def personal_data(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List each document's PII spans, with counts and a checksum for those flagged as ``base``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    detector = load_or_fit(spark, model_dir, PiiDetector, lambda: PiiDetector.fit(docs))
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(formatted, ",")

    return with_column_evaluated_once(docs, "found", detector.spans()).select(
        "doc_id",
        *[
            count_base_spans(kind.name).alias(f"n_{kind.name}")
            for kind in detector.kinds
            if kind.check
        ],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )
