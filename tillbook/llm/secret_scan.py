"""Incrementally scan versioned texts for credentials, scanning each distinct text once per rule.

A ledger caches the findings for each (blob, rule version) pair, where a blob is a text addressed
by its SHA-256. Later runs scan only the pairs missing from the ledger. The ledger stores offsets,
never the secrets themselves. The scan is implemented entirely in Spark SQL.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.tasks import make_temp_column_name, sanitize_text
from tillbook.operators.joins import fits_broadcast
from tillbook.session import materialize
from tillbook.sources.files import HadoopFiles

_LEDGER_SCHEMA = "blob_id binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regular expression that must not match the empty string.

    Leftmost, non-overlapping matches are reported as findings of ``kind``, unless capture group
    ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Secret assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("login", r"://[^\s:/@]++:[^\s/@]++@"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = RULES,
    *,
    into: str = "secrets",
) -> DataFrame:
    """Update the ledger and add the secrets found in each row's ``text`` as column ``into``.

    Each row is one version of a text. An existing column named ``into`` is replaced; other columns,
    such as a path or revision, are preserved. Null text is treated as the empty blob. Duplicate
    rows are preserved, and empty input produces empty output.

    Returns:
        ``versions`` with an array of (``kind``, ``start``, ``end``) structs. Offsets are in code
        points and ``end`` is exclusive. The array is sorted by start, then by position in
        ``rules``, and is empty if the text has no secrets.
    """
    update_ledger(versions, ledger_path, rules)
    findings = materialize(
        _aggregate_findings(
            read_ledger(versions.sparkSession, ledger_path, rules), rules
        )
    )
    n_spans = findings.agg(F.sum(F.size("secrets"))).first()[0] or 0

    # Both join inputs are plain scans, so Spark can split skewed keys (blobs with very many paths).
    blob_id_col = make_temp_column_name()
    secrets_col = make_temp_column_name()
    findings = findings.toDF(blob_id_col, secrets_col)
    if fits_broadcast(findings, n_spans):
        findings = F.broadcast(findings)
    return (
        versions.join(findings, _blob_id() == F.col(blob_id_col), "left")
        .withColumn(into, F.coalesce(secrets_col, F.array()))
        .drop(blob_id_col, secrets_col)
    )


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return how many there were.

    Each ledger row holds the complete result for one pair, so the ledger stays consistent after
    interrupted or concurrent runs.
    """
    spark = versions.sparkSession
    blobs = versions.select(_blob_id().alias("blob_id"), sanitize_text())
    ledger_by_blob = read_ledger(spark, ledger_path, rules).groupBy("blob_id")
    required_versions = F.lit([rule.version for rule in rules])
    scan_status = materialize(
        blobs.select("blob_id")
        .distinct()
        .join(
            ledger_by_blob.agg(F.collect_set("rule_version").alias("done")),
            "blob_id",
            "left",
        )
        .select(
            "blob_id",
            F.array_except(required_versions, F.coalesce("done", F.array())).alias(
                "missing"
            ),
        )
    )
    n_blobs, n_pending, n_pairs = scan_status.selectExpr(
        "count(*)", "count_if(size(missing) > 0)", "sum(size(missing))"
    ).first()
    if not n_pending:
        return 0

    # When few blobs are pending, a broadcast semi join avoids shuffling already scanned texts.
    pending = scan_status.filter("size(missing) > 0")
    if 2 * n_pending <= n_blobs and fits_broadcast(pending, n_pending):
        blobs = blobs.join(F.broadcast(pending.select("blob_id")), "blob_id", "semi")
    blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    _scan_blobs(blobs_to_scan, rules).write.mode("append").parquet(ledger_path)
    return n_pairs


def read_ledger(
    spark: SparkSession, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Read the ledger rows for the given rule versions. A missing ledger is treated as empty."""
    if not HadoopFiles(spark, ledger_path).exists(""):
        return spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    ledger_rows = spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
    return ledger_rows.filter(
        F.col("rule_version").isin([rule.version for rule in rules])
    )


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each span, or each group of overlapping spans, with ``marker``.

    If there are no spans, the text is returned unchanged, even if null. Runtime is linear in the
    text length regardless of the number of spans, because UTF-32 allows constant-time indexing.
    """
    valid_text = F.make_valid_utf8(text)
    # With starts and ends sorted independently, no span covers the gap from an end to the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), F.length(valid_text))

    def replace_spans(utf32_bytes: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            gap_bytes = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substr(utf32_bytes, 4 * end + 1, 4 * (start - end)),
            )
            return F.when(end <= start, F.decode(gap_bytes, "UTF-32"))

        return F.array_join(F.zip_with(ends, starts, extract_gap), marker)

    redacted = F.transform(F.array(F.encode(valid_text, "UTF-32")), replace_spans)[0]
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _blob_id() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build a ledger row for each blob and each of its ``missing`` rule versions.

    Spark does not report match offsets, so they are computed as a running sum of match and gap
    lengths. The input is already partitioned by blob, so no extra shuffle is needed.
    """
    results = F.array(*map(_matches, dict.fromkeys(rules)))
    matches = blobs.select("blob_id", F.inline(F.array_compact(results))).select(
        "blob_id",
        "rule_version",
        F.posexplode_outer("matches").alias("number", "match"),
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    span = F.expr("IF(match.is_valid, struct(end - match.length AS start, end), NULL)")
    return (
        matches.withColumn("end", end)
        .groupBy("blob_id", "rule_version")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _matches(rule: SecretRule) -> Column:
    """Return the rule version with its match and gap lengths, or null if already scanned."""
    pattern = F.lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    secrets = F.regexp_extract_all("text", pattern, rule.group)
    match_info = F.arrays_zip(
        get_lengths(F.split("text", pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all("text", pattern, 0)).alias("length"),
        F.transform(secrets, lambda secret: F.length(secret) >= rule.min_length).alias(
            "is_valid"
        ),
    )
    result = F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.when(F.col("text").rlike(rule.pattern), match_info).alias("matches"),
    )
    return F.when(F.array_contains("missing", rule.version), result)


def _aggregate_findings(
    ledger_rows: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Aggregate ledger rows into a ``secrets`` array per blob, omitting blobs with no findings."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rank"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return (
        ledger_rows.select("blob_id", rank.cast("int").alias("rank"), F.inline("spans"))
        .groupBy("blob_id")
        .agg(F.transform(sorted_spans, to_finding).alias("secrets"))
    )
