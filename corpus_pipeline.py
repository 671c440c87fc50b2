"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the output of the previous one. Every stage except the last preserves its input
schema. Null text is treated as an empty string, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from threadlake.llm import queries
from threadlake.llm.decontamination import find_contamination
from threadlake.llm.frames import unwrap_row, row_struct
from threadlake.llm.quality import score_quality
from threadlake.llm.secrets import SecretLedger, redact
from threadlake.llm.simhash import SimHash
from threadlake.operators.parsing import repartition_if_needed
from threadlake.runtime.scratch import (
    release_materialized,
    materialize,
    create_scratch_folder,
)
from threadlake.runtime.session import get_session, eager_shuffle_cleanup
from threadlake.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    scored_df = score_quality(
        _select_text_and_row(docs), queries.train_quality_model(spark, sf_dir)
    )
    return unwrap_row(scored_df.filter(col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates."""
    return SimHash(shingle_words=4, radius=4).deduplicate(repartition_if_needed(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    flagged_df = find_contamination(
        _select_text_and_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_row(flagged_df.filter(~col("contaminated")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted rows."""
    scanned_df = SecretLedger(spark, create_scratch_folder(spark, "ledger")).scan(
        _select_text_and_row(docs)
    )
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(size("findings") > 0, redacted_row).otherwise(col("row"))
    return unwrap_row(
        scanned_df.withColumn("text", redact("text")).withColumn("row", output_row)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    encoded_df = queries.load_word_codec().encode(
        repartition_if_needed(docs.select("doc_id", "text")), decoded=True
    )
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with eager_shuffle_cleanup(spark):
            result_df = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result_df
    return docs


def main() -> None:
    """Run the pipeline over a folder of tables, and write the token IDs as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder of documents, labels and benchmark")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.out)


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row, nested in a struct so new columns cannot overwrite it."""
    return repartition_if_needed(docs).select(row_struct(), "text")


if __name__ == "__main__":
    main()
