"""Incremental secret scanning across all versions of a text corpus.

Texts are keyed by SHA-256 and rules by a hash of their definition. A ledger records the result for
each (text, rule) pair, including pairs with no findings, so a rule only runs on texts it has not
scanned before. A new commit scans only its changed files, and a changed rule triggers one pass of
that rule. The implementation uses only built-in Spark SQL functions.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.llm.columns import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    content_hash,
    null_to_empty,
)
from driftline.storage.folders import Folder
from driftline.storage.scratch import materialize, scratch_folder
from driftline.storage.tables import AppendTable

_LEDGER_ENTRY_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)
# Chunk size for redaction, in code points. One object per code point would exhaust the heap.
_CHUNK_LENGTH = 256


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. The secret is the capture `group`, which must end
    where the match ends. Secrets shorter than `min_length` characters are not reported, but their
    matches still consume input.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A hash of all fields, so that any change to the rule invalidates its earlier results."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Documented formats of PEM keys, JSON Web Tokens, URL passwords, and GitHub and Slack tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", min_length=6, group=1),
    Rule("vendor_token", r"gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Stores scan results in a Parquet table at `path`, or in scratch space if no path is given.

    Each update appends one batch atomically. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self.rules = tuple(dict.fromkeys(rules))
        self._table = AppendTable(
            Folder(spark, path) if path else scratch_folder(spark, "ledger")
        )
        self._table.declare(StructType.fromDDL(_LEDGER_ENTRY_SCHEMA))

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Return every input row with the `findings` for its `text`, scanning incrementally.

        Findings are structs of `kind`, `start` and `end`, sorted by start and then by rule. Offsets
        are zero-based code points and the end is exclusive. An existing `findings` column is replaced;
        all other columns, such as path and commit, pass through, including nulls. Null text is treated
        as empty. Texts are not truncated, duplicate rows are preserved, and empty input returns no rows.
        """
        self.update(versions_df)
        findings_df = materialize(self._findings_by_blob())
        n_findings = findings_df.agg(F.sum(F.size("findings"))).first()[0] or 0
        keyed_df = versions_df.drop("findings").select(
            F.struct("*").alias("row"), content_hash("text").alias("blob")
        )
        joined_df = keyed_df.join(
            broadcast_if_small(findings_df, n_findings), "blob", "left"
        )
        return joined_df.select(
            "row.*", F.coalesce("findings", F.array()).alias("findings")
        )

    def update(self, versions_df: DataFrame) -> int:
        """Scan the (text, rule) pairs missing from the ledger and return the number of distinct texts scanned."""
        texts_df = versions_df.select(
            content_hash("text").alias("blob"), null_to_empty("text").alias("text")
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.collect_set("rule_version").alias("seen"))
        )
        pending_rules = F.array_except(
            F.lit(self._versions), F.coalesce("seen", F.array())
        ).alias("due")
        blobs_df = texts_df.select("blob").distinct().join(scanned_df, "blob", "left")
        pending_df = materialize(
            blobs_df.select("blob", pending_rules).filter(F.size("due") > 0)
        )
        n_pending = pending_df.count()
        if n_pending <= MAX_BROADCAST_ROWS:
            # For small updates, filter out already scanned texts before the shuffle.
            texts_df = texts_df.join(F.broadcast(pending_df), "blob", "left_semi")
        if n_pending:
            entries_df = _scan_blobs(
                texts_df.dropDuplicates(["blob"]).join(pending_df, "blob"), self.rules
            )
            self._table.append(entries_df, self._table.next_batch_no())
        return n_pending

    def entries(self) -> DataFrame:
        """Return the ledger entries (`blob`, `rule_version`, `spans`) for the current rules."""
        return self._table.read().filter(F.col("rule_version").isin(self._versions))

    @property
    def _versions(self) -> list[str]:
        return [rule.version for rule in self.rules]

    def _findings_by_blob(self) -> DataFrame:
        rule_no = F.array_position(F.lit(self._versions), F.col("rule_version")).cast(
            "int"
        )
        spans_df = self.entries().select(
            "blob", rule_no.alias("rule_no"), F.inline("spans")
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "rule_no", "end")))
        kinds = F.lit([rule.kind for rule in self.rules])

        def build_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule_no"])
            return F.struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return spans_df.groupBy("blob").agg(
            F.transform(sorted_spans, build_finding).alias("findings")
        )


def redacted(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding with `mask`, merging overlapping findings. Null text stays null."""
    # With starts and ends sorted independently, each unredacted gap runs from an end to the next start.
    redaction_inputs = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0).alias(
            "chunks"
        ),
        F.array_prepend(F.sort_array(findings["end"]), 0).alias("gap_starts"),
        F.array_append(F.sort_array(findings["start"]), F.length(text)).alias(
            "gap_ends"
        ),
    )

    def join_gaps(inputs: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_LENGTH).cast("int") for offset in (start, end)
            )
            chunk_text = F.array_join(
                F.slice(
                    inputs["chunks"], first_chunk + 1, last_chunk - first_chunk + 1
                ),
                "",
            )
            offset_in_chunk = (start % _CHUNK_LENGTH).cast("int")
            length = (end - start).cast("int")
            return F.when(start <= end, chunk_text.substr(offset_in_chunk + 1, length))

        return F.array_join(
            F.zip_with(inputs["gap_starts"], inputs["gap_ends"], extract_gap), mask
        )

    # Bind the struct as a lambda argument so that the text is split once rather than once per gap.
    return F.when(
        F.size(findings) > 0, F.transform(F.array(redaction_inputs), join_gaps)[0]
    ).otherwise(text)


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the pending rules in its `due` column and return the ledger entries.

    Spark returns regex matches without their offsets, so offsets are computed as running sums of gap
    and match lengths. This needs no shuffle because the rows are already partitioned by blob.
    """
    per_rule = [
        F.struct(
            F.lit(rule.version).alias("rule_version"), _matches(rule).alias("matches")
        )
        for rule in rules
    ]
    blob_rules_df = blobs_df.select("blob", "due", F.inline(F.array(*per_rule)))
    matches_df = (
        blob_rules_df.filter(F.array_contains("due", F.col("rule_version")))
        .select(
            "blob",
            "rule_version",
            F.posexplode_outer("matches").alias("match_no", "match"),
        )
        .select("blob", "rule_version", "match_no", "match.*")
    )
    match_window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
    end = F.sum(F.col("gap") + F.col("length")).over(
        match_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.when(
        F.col("secret").isNotNull(),
        F.struct((F.col("end") - F.col("secret")).alias("start"), "end"),
    )
    grouped_matches = matches_df.withColumn("end", end).groupBy("blob", "rule_version")
    return grouped_matches.agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _matches(rule: Rule) -> Column:
    """Return the lengths of each match, its preceding `gap` and its `secret` (null if too short).

    The result is null if the rule is not pending or does not match.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def get_lengths(parts: Column, min_length: int = 0) -> Column:
        return F.transform(
            parts, lambda part: F.when(F.length(part) >= min_length, F.length(part))
        )

    matches = F.arrays_zip(
        get_lengths(F.split(text, pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, pattern, 0)).alias("length"),
        get_lengths(
            F.regexp_extract_all(text, pattern, rule.group), rule.min_length
        ).alias("secret"),
    )
    return F.when(
        F.array_contains("due", rule.version) & text.rlike(rule.pattern), matches
    )
