"""Incrementally scan all file versions for credentials, once per distinct content and rule.

Implemented entirely in Spark SQL, with no Python UDFs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from threadlake.llm.frames import text_or_empty, unwrap_row, row_struct
from threadlake.operators.joins import is_broadcastable, lookup_join
from threadlake.operators.keyed import first_per_key
from threadlake.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from threadlake.runtime.session import eager_shuffle_cleanup
from threadlake.sources.parts import MultipartTable

_SPAN_FIELDS = ("start", "end", "byte_start", "byte_end")
_LEDGER_SCHEMA = {
    "blob": "binary",
    "versions": "array<string>",
    "spans": "array<struct<version string, start long, end long, byte_start long, byte_end long>>",
}


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost non-overlapping matches are candidate secrets.

    The secret is capture group ``group`` and must be at least ``least_chars`` characters long. The
    group must end the match, and the pattern must not match the empty string. A finding spans the
    secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest of the rule's matching settings, so changing any of them gives a new version."""
        prefix = "whole:" if self.whole_match else ""
        definition = f"{prefix}{self.group}:{self.least_chars}:{self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:12]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Documented formats of common credential types.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[0-9][A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +([A-Za-z0-9._~+/-]{24,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1, least_chars=4),
    # The body may contain escaped newlines (as in JSON) and encrypted keys' hyphenated headers.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        r"[\w\s\\+/=:,.]++(?:-[\w\s\\+/=:,.]++){0,8}"
        r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class SecretLedger:
    """An on-disk record of which rule versions have scanned each blob, and their findings.

    A blob is a text keyed by its SHA-256; null text is treated as empty. Input rows are file
    versions and may use any columns to identify path and revision. The ledger stores only offsets,
    never the secrets themselves. Scans commit atomically, so an interrupted scan can be rerun, and
    concurrent scans at worst duplicate some work.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        self.rules = {rule.version: rule for rule in rules}
        if not rules or len(self.rules) < len(rules):
            raise ValueError("A ledger needs rules, and no two of them may be the same")
        self._table = MultipartTable(spark, path, _LEDGER_SCHEMA)

    def scan(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Update the ledger from ``df`` and return its rows with their findings."""
        self.update(df, text_col)
        return self.findings(df, text_col)

    def update(self, df: DataFrame, text_col: str = "text") -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        texts = df.select(
            _content_hash(text_col), text_or_empty(text_col).alias("text")
        )
        scanned_versions = flatten(collect_set("versions")).alias("versions")
        scan_history = self._table.read().groupBy("blob").agg(scanned_versions)
        missing_versions = array_except(
            lit(list(self.rules)), coalesce("versions", array())
        )
        pending = (
            texts.select("blob")
            .distinct()
            .join(scan_history, "blob", "left")
            .select("blob", missing_versions.alias("versions"))
            .filter(size("versions") > 0)
        )
        with scratch_scope(), eager_shuffle_cleanup(df.sparkSession):
            pending, metrics = materialize_with_metrics(
                pending, pairs=F.sum(size("versions"))
            )
            if metrics["pairs"]:
                if is_broadcastable(pending):
                    texts = texts.join(pending, "blob", "left_semi")
                blobs = first_per_key(texts, ["blob"], "blob").join(pending, "blob")
                self._table.append(self._scanned(blobs))
        return metrics["pairs"] or 0

    def findings(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each row's ``blob`` hash and its recorded ``findings`` for the current rules.

        Each finding has a ``kind`` and ``start`` and exclusive ``end`` offsets, in both code points
        and bytes. Findings are sorted by start, then rule order, and may overlap. Texts with no
        findings, or not yet scanned, get an empty array. Duplicate rows each get their findings.
        """
        kinds = lit([rule.kind for rule in self.rules.values()])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["rule"].cast("int"))
            return struct(
                kind.alias("kind"), *(span[name].alias(name) for name in _SPAN_FIELDS)
            )

        sorted_spans = sort_array(
            collect_set(struct("start", "rule", *_SPAN_FIELDS[1:]))
        )
        # Few blobs have findings. Materialize them to allow a broadcast and avoid shuffling text.
        blob_findings = materialize(
            self._table.read()
            .select("blob", inline("spans"))
            .withColumn("rule", array_position(lit(list(self.rules)), F.col("version")))
            .filter(F.col("rule") > 0)
            .groupBy("blob")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )
        joined = lookup_join(
            df.select(row_struct(), _content_hash(text_col)),
            blob_findings,
            "blob",
            "left",
        )
        return unwrap_row(
            joined, blob=lower(F.hex("blob")), findings=coalesce("findings", array())
        )

    def _scanned(self, blobs: DataFrame) -> DataFrame:
        """Scan each blob into one ledger row, computing end offsets as running sums of lengths."""
        matches = posexplode_outer(concat(*map(_candidates, self.rules.values())))
        window = Window.partitionBy("blob", "match.version").orderBy("number")
        end, byte_end = (
            F.sum(f"match.{unit}_advanced").over(window) for unit in ("chars", "bytes")
        )
        offsets = (
            end - F.col("match.chars"),
            end,
            byte_end - F.col("match.bytes"),
            byte_end,
        )
        span = struct(
            "match.version",
            *(col.alias(name) for col, name in zip(offsets, _SPAN_FIELDS)),
        )
        return (
            blobs.select("blob", "versions", matches.alias("number", "match"))
            .select(
                "blob", "versions", when(F.col("match.accepted"), span).alias("span")
            )
            .groupBy("blob", "versions")
            .agg(collect_list("span").alias("spans"))
        )


def redact(
    text_col: str, findings_col: str = "findings", marker: str = "[REDACTED]"
) -> Column:
    """Replace each run of overlapping or adjacent findings with a single ``marker``.

    Text without findings, including null, is unchanged. Start and end offsets are sorted
    independently, and text is kept only where an end precedes the next start.
    """
    starts, ends = (
        sort_array(F.col(findings_col)[name]) for name in ("byte_start", "byte_end")
    )

    def extract_unredacted(data: Column) -> Column:
        gaps = arrays_zip(
            array_prepend(ends, 0).alias("first"),
            array_append(starts, octet_length(data)).alias("end"),
        )
        valid_gaps = F.filter(
            gaps,
            lambda gap, i: (gap["first"] < gap["end"])
            | (i == 0)
            | (i == size(findings_col)),
        )
        return transform(
            valid_gaps, lambda gap: _slice_bytes(data, gap["first"], gap["end"])
        )

    # Bind the text as a lambda argument so it is cast once rather than once per segment.
    segments = transform(
        array(text_or_empty(text_col).cast("binary")), extract_unredacted
    )[0]
    return when(size(findings_col) > 0, array_join(segments, marker)).otherwise(
        F.col(text_col)
    )


def _candidates(rule: SecretRule) -> Column:
    """Return matches with span lengths and end-offset deltas, if the rule is pending for a blob."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split("text", pattern).alias("before"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def measure_match(match: Column) -> Column:
        consumed = concat(match["before"], match["whole"])
        secret = match["secret"]
        span_text = match["whole"] if rule.whole_match else secret
        return struct(
            lit(rule.version).alias("version"),
            (length(secret) >= rule.least_chars).alias("accepted"),
            length(span_text).alias("chars"),
            octet_length(span_text).alias("bytes"),
            length(consumed).alias("chars_advanced"),
            octet_length(consumed).alias("bytes_advanced"),
        )

    needs_scan = array_contains("versions", rule.version) & F.col("text").rlike(
        rule.pattern
    )
    return when(needs_scan, transform(matches, measure_match)).otherwise(array())


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256)).alias("blob")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )
