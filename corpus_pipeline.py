"""Pipeline that turns raw documents into packed training sequences.

The stages filter out low-quality documents, remove near duplicates, remove benchmark contamination,
redact secrets and pack the result. Every stage but the last preserves all input columns, regardless
of their names or null values. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_leaks
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import (
    QUALITY_THRESHOLD,
    TOKENIZER,
    read_table,
    with_quality_score,
)
from tillbook.llm.secret_scan import redact, scan_secrets
from tillbook.llm.tasks import make_temp_column_name
from tillbook.llm.tokenizing import get_tokenizer_path
from tillbook.session import build_session, new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    The score depends only on the full text, with null treated as empty, so duplicate rows are kept
    or dropped together. The threshold is inclusive. If there are no labels, all documents are kept.
    """
    score_col = make_temp_column_name()
    scored_df = with_quality_score(docs, read_table(spark, sf_dir, "labels"), score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 5-word shingles have a Jaccard similarity of at least 80%.

    Each group keeps a single row with its lowest ``doc_id``. Rows with no words or a null ID are
    not grouped.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase an item in the ``benchmark`` table.

    Null and empty texts never match. Rows with the same ``doc_id`` are kept or dropped together,
    and rows with a null ID are identified by their text.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars``.

    No rows are dropped. Rows without credentials, including those with null text, are unchanged.
    """
    findings_col = make_temp_column_name()
    scanned_df = scan_secrets(
        docs, new_scratch_path(spark, "secret-ledger"), into=findings_col
    )
    n_chars = F.when(F.size(findings_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    redacted_df = scanned_df.withColumn(
        "text", redact(F.col("text"), F.col(findings_col))
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(findings_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's token IDs and position.

    No row is truncated. A null or empty text is encoded as just the end-of-sequence token.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result to shared scratch storage."""
    scratch_path = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents, labels, benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
