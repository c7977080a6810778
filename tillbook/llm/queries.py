"""Queries that run each corpus operator on a directory's full tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.jaccard_join import JaccardJoin
from tillbook.llm.language_model import LanguageModel
from tillbook.llm.main_text import extract_main_text, fit_block_classifier
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import BASE_KINDS, PersonalDataTagger
from tillbook.llm.personal_data_examples import generate_labelled_examples
from tillbook.llm.quality_classifier import QualityClassifier
from tillbook.llm.quality_rules import apply_quality_rules, fit_quality_model
from tillbook.llm.secret_scan import BASE_RULES, scan_secrets
from tillbook.llm.selection import in_fold
from tillbook.llm.tasks import make_temp_column_name, sanitize_text
from tillbook.llm.token_store import write_token_store
from tillbook.llm.tokenizing import get_tokenizer_path
from tillbook.session import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def with_quality_score(
    docs: DataFrame, labels: DataFrame, output_col: str
) -> DataFrame:
    """Fit the quality classifier and add its score, using text byte length as the only metadata."""
    size_col = make_temp_column_name()
    docs_with_size = docs.withColumn(size_col, F.octet_length(sanitize_text()))
    return (
        QualityClassifier.fit(docs_with_size, labels, metadata=[size_col])
        .score(docs_with_size, into=output_col)
        .drop(size_col)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, sf_dir, "pages")
    articles = extract_main_text(pages, fit_block_classifier(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PII spans of each document, with counts and a digest of the strict matches."""
    docs = read_table(spark, sf_dir, "documents")
    tagged = PersonalDataTagger.fit(generate_labelled_examples(docs)).tag(docs)
    return tagged.select(
        "doc_id",
        *_build_span_report_columns(BASE_KINDS, F.col("base_spans"), F.col("spans")),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with at least 85% Jaccard similarity on 4-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return JaccardJoin.of(docs, shingle_words=4, percent=85).components()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(TOKENIZER)
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 1)
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality probability with a model trained on 75% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(4, 2)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scored = with_quality_score(docs, labels, "score")
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_table(spark, sf_dir, "documents")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), get_tokenizer_path(TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.read(store.keys(spark)).select("doc_id", "start", "n_tokens", checksum)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that copy or paraphrase benchmark items, and list the matching items."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("common_share").alias("common_share"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(array_join(item_ids, ','), '') AS items",
            "zeroifnull(common_share) AS common_share",
        )
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of base rule matches."""
    docs = read_table(spark, sf_dir, "documents")
    scanned = scan_secrets(docs, new_scratch_path(spark, "secret-ledger"))
    kinds = tuple(rule.kind for rule in BASE_RULES)
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
    return scanned.select(
        "doc_id", *_build_span_report_columns(kinds, base_spans, F.col("secrets"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, model).drop("text")


def _build_span_report_columns(
    kinds: tuple[str, ...], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Build columns for the base span counts by kind, their SHA-256, and all spans as a string."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_spans, kinds), digest, format_spans(all_spans).alias("spans")]
