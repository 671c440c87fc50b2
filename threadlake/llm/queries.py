"""Queries that run each operator with its production settings over full tables in a directory.

The directory contains ``documents`` and, where needed, ``labels``, ``benchmark`` and ``pages``.
Large outputs, such as texts and token lists, are reported as digests.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from threadlake.llm.bpe import BytePairCodec
from threadlake.llm.decontamination import find_contamination
from threadlake.llm.divergence import evaluate_quality
from threadlake.llm.language import fit_language_model
from threadlake.llm.main_text import extract_main_text
from threadlake.llm.profiles import build_language_profiles
from threadlake.llm.quality import fit_quality_classifier, score_quality
from threadlake.llm.rule_ensemble import RuleEnsemble
from threadlake.llm.sampling import held_out
from threadlake.llm.secrets import FORMAT_RULES, GENERIC_RULES, SecretLedger
from threadlake.llm.sharding import write_shuffled_shards
from threadlake.llm.simhash import SimHash
from threadlake.llm.substrings import SubstringDeduplicator
from threadlake.operators.parsing import repartition_if_needed
from threadlake.runtime.scratch import create_scratch_folder
from threadlake.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID among its near-duplicates."""
    clusters = SimHash(shingle_words=4, radius=4).classes(
        _read_documents(spark, data_dir)
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = SubstringDeduplicator(window_words=13).remove(
        _read_documents(spark, data_dir)
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble fitted on the training split."""
    scored = score_quality(
        _read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distance to the nearest language, and filter decision."""
    docs = _read_documents(spark, data_dir, "lang")
    return evaluate_quality(docs, build_language_profiles(docs)).drop("text", "lang")


def shuffled_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight row-balanced shards and return their shards and slots."""
    path = f"{out_dir or create_scratch_folder(spark, 'shards')}/documents"
    sharded = write_shuffled_shards(
        read_table(spark, data_dir, "documents"), path, shards=8
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network fitted on the training split."""
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", held_out())
    predictions = fit_language_model(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the generic ones.

    A generic finding spans the whole match, so an assignment's span starts at the key name.
    """
    rules = [
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    ledger = SecretLedger(
        spark, ledger_dir or create_scratch_folder(spark, "ledger"), rules
    )
    scanned = ledger.scan(_read_documents(spark, data_dir))
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and list the matched items and positions."""
    benchmark = read_table(spark, data_dir, "benchmark")
    results = find_contamination(_read_documents(spark, data_dir), benchmark)
    count = size("matches").cast("long").alias("n_matches")
    return results.select(
        "doc_id", "contaminated", count, to_json("matches").alias("matches")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = load_word_codec(tokenizer_dir).encode(
        _read_documents(spark, data_dir), decoded=True
    )
    return encoded.select("doc_id", *token_digests())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_if_needed(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_main_text(pages).drop("html")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def load_word_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_file(f"{folder}/{TOKENIZER_FILE}")


def token_digests() -> list[Column]:
    """Build columns for the length and SHA-256 of ``token_ids`` and the SHA-256 of ``decoded``."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )
