"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftmend.llm.corpus import in_fold
from driftmend.llm.decontamination import (
    build_contamination_report,
    find_leaked_passages,
)
from driftmend.llm.embedding_dedup import SearchConfig, cluster_embeddings
from driftmend.llm.language_id import fit_language_model, identify_languages
from driftmend.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from driftmend.llm.mixing import MixConfig, plan_mix
from driftmend.llm.ngram_model import fit_ngram_model, score_texts
from driftmend.llm.quality import RankingConfig, score_quality
from driftmend.llm.secret_scan import (
    KINDS,
    PATTERN_KINDS,
    format_spans,
    filter_spans_by_kind,
    scan_secrets,
)
from driftmend.llm.simhash import cluster_by_simhash
from driftmend.llm.token_files import EncodingConfig, index_documents, write_token_files
from driftmend.queries.dataset import read_table
from driftmend.runtime import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.98
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_RANKING_CONFIG = RankingConfig(pass_mark=0.3)
# (held-out fold, number of folds) for each model.
LANGUAGE_HOLD_OUT = (2, 4)
NGRAM_HOLD_OUT = (2, 7)
QUALITY_HOLD_OUT = (0, 5)


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source by cycling through :data:`SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


MIX_CONFIG = MixConfig(repeating_weights, volume=1.5, max_epochs=2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLD_OUT))


def write_and_index_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    order_by: Sequence[str] = ("doc_id",),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``, and
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoding = EncodingConfig(tokenizer_path, EOS_TOKEN_ID, word_by_word=True)
    write_token_files(documents, output_dir, encoding, order_by=order_by)
    return index_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of pattern-matched spans."""
    spans = F.col("spans")
    counts = [
        F.size(filter_spans_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in KINDS
    ]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts[: len(PATTERN_KINDS)],
        F.sha2(format_spans(filter_spans_by_kind(spans, PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        *counts[len(PATTERN_KINDS) :],
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus to Arrow files and return each document's offset, length and checksum."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return each document's line counts and cleaned-text digest."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length=20, min_documents=3)
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by n-gram log10 probability, holding one of seven folds out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*NGRAM_HOLD_OUT)
    model = fit_ngram_model(documents.filter(~is_held_out))
    return score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the corpus size."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix.usage().select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, holding out one of five label folds."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(
        documents, load_training_labels(spark, data_dir), QUALITY_RANKING_CONFIG
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLD_OUT).alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ``doc_id`` in its cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaked_passages(documents, read_table(spark, data_dir, "benchmark"))
    return build_contamination_report(documents, leaks)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's near duplicates within its label and flag cluster representatives."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), SearchConfig(MIN_COSINE)
    )
