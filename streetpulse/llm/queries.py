"""Predefined corpus queries. Each takes a session and a directory of ``NAME.parquet`` tables and processes all rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetpulse.llm import personal_data, secret_scan
from streetpulse.llm.decontamination import find_contamination
from streetpulse.llm.documents import prepare_join_side
from streetpulse.llm.near_dedup import find_near_duplicates
from streetpulse.llm.packing import pack_pieces
from streetpulse.llm.quality import fit_quality, score_quality
from streetpulse.llm.suffix_dedup import remove_repeated_passages
from streetpulse.llm.tokens import tokenize_and_split
from streetpulse.llm.toxicity import train_toxicity
from streetpulse.llm.url_filter import ALLOW, BLOCK, UrlFilter
from streetpulse.plans.sizes import repartition_if_small
from streetpulse.sources.tables import table_path

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Site-level allow/block rules, which take precedence over vocabulary matching.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of the base kinds, all spans, and live and example counts."""
    scanned = secret_scan.scan_secrets(
        read_texts(spark, data_dir, "documents"), *repository_and_owner()
    )
    base_secrets = F.filter("secrets", lambda secret: secret.is_base)
    return scanned.select(
        "doc_id",
        *(
            _count_matching_spans(base_secrets, "kind", rule.name).alias(
                f"n_{rule.name}"
            )
            for rule in secret_scan.SECRET_PATTERNS
            if rule.is_base
        ),
        F.sha2(_listed(base_secrets), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        _count_matching_spans(F.col("secrets"), "verdict", secret_scan.LIVE).alias(
            "n_live"
        ),
        _count_matching_spans(F.col("secrets"), "verdict", secret_scan.EXAMPLE).alias(
            "n_examples"
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's passages of 50 or more words duplicated in the corpus, and remove later occurrences."""
    return remove_repeated_passages(read_texts(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token ID checksum."""
    return pack_pieces(
        build_token_pieces(read_texts(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item IDs."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_contamination(
        documents, spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    return scanned.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block decision, matching rule and vocabulary matches for each page's URL."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    classified = pages.select(
        "page_id", UrlFilter(URL_RULES).judge("url").alias("judgement")
    )
    return classified.select("page_id", "judgement.*").withColumn(
        "terms", F.array_join("terms", ",")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    documents = read_texts(spark, data_dir, "documents")
    model = train_toxicity(documents, read_training_labels(spark, data_dir))
    scored = documents.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        model.judge("text").alias("toxicity"),
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "toxicity.score",
        "int(toxicity.score >= 0.5) AS predicted",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using documents labeled high quality as the trusted text."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    trusted_ids = (
        spark.read.parquet(table_path(data_dir, "labels"))
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    model = fit_quality(
        documents.join(prepare_join_side(trusted_ids), "doc_id", "left_semi"), documents
    )
    return score_quality(documents, model).select("doc_id", "quality.*")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the seed matches, plus seed and context-discovered spans."""
    scanned = personal_data.find_personal_data(read_texts(spark, data_dir, "documents"))
    seeds = F.filter("spans", lambda span: span.is_seed)
    discovered = F.filter("spans", lambda span: ~span.is_seed)
    context_spans = F.sort_array(
        F.transform(discovered, lambda span: span.withField("kind", F.lit("context")))
    )
    return scanned.select(
        "doc_id",
        *(
            _count_matching_spans(seeds, "kind", kind).alias(f"n_{kind}")
            for kind in personal_data.KINDS
        ),
        F.sha2(_listed(seeds), 256).alias("base_sha256"),
        _listed(F.concat(seeds, context_spans)).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% similarity of five-word shingles and flag the document retained per cluster."""
    return find_near_duplicates(
        read_texts(spark, data_dir, "documents"), min_percent=85
    )


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table_name)))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding documents in the 20% holdout set."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~_is_held_out())


def repository_and_owner() -> tuple[Column, Column]:
    """Return columns for the repository (``source``) and its owner (the part of ``source`` before the first slash)."""
    return F.col("source"), F.substring_index("source", "/", 1)


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with ``ids`` and ``ids_crc32``. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        documents, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _count_matching_spans(spans: Column, field: str, value: str) -> Column:
    return F.size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
