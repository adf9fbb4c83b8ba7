"""Rule-based URL filtering with a word-based classifier as the fallback.

URLs labeled by a rule are the training data for a multinomial naive Bayes model that classifies the
rest. Names in hosts and paths are segmented into words, so an unseen name like `bestcasinodeals`
picks up the weight learned for `casino`. The model is stored as a table and scores every URL.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.columns import broadcast_if_small, null_to_empty
from driftline.llm.segmentation import extract_letter_runs, segment_names
from driftline.storage.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Fixed-point weights keep sums deterministic regardless of aggregation order.
_WEIGHT_TYPE = "decimal(18, 9)"


class UrlRule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    lexicon_df: DataFrame,
    smoothing: float = 1.0,
) -> DataFrame:
    """Classify each row's `url` and return `page_id`, `host`, `path`, `rule`, `verdict` and `block_log_odds`.

    The longest matching rule takes precedence, with ties broken by longer host and then by rule order.
    If no rule matches, `rule` is null and the URL is blocked when the model's log odds are positive.
    `lexicon_df` has the schema returned by `segmentation.count_words`.

    The host follows the first `://` and is lowercased (ASCII only); the path ends before `?` or `#`.
    Both are empty if the URL is null or lacks `://`, in which case the model's prior sets the verdict.
    If the training data has no blocked URLs, the model allows everything. URLs are not truncated. Null
    IDs and duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls_df = materialize(
        df.select("page_id", host.alias("host"), path.alias("path"))
        .select(
            "*",
            F.monotonically_increasing_id().alias("row_no"),
            _best_matching_rule(rules).alias("best"),
        )
        .select("row_no", "page_id", "host", "path", "best.*")
    )
    n_blocked, n_allowed = urls_df.agg(*_class_counts()).first()
    prior = F.log(F.lit((n_blocked + smoothing) / (n_allowed + smoothing)))
    names_df = urls_df.select(
        "row_no",
        "verdict",
        F.inline(F.concat(_extract_names("host"), _extract_names("path"))),
    )
    weights_df = materialize(_compute_name_weights(names_df, lexicon_df, smoothing))

    weighted_names_df = names_df.join(
        broadcast_if_small(weights_df, weights_df.count()), ["field", "name"]
    )
    evidence_df = weighted_names_df.groupBy("row_no").agg(
        F.sum("weight").cast("double").alias("evidence")
    )
    scored_df = urls_df.join(evidence_df, "row_no", "left").withColumn(
        "block_log_odds", prior + F.zeroifnull("evidence")
    )
    model_verdict = F.when(
        (F.col("block_log_odds") > 0) & F.lit(n_blocked > 0), "block"
    ).otherwise("allow")
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict)).drop(
        "row_no", "evidence"
    )


def strip_html_tags(html: Column) -> Column:
    """Replace HTML tags with spaces so that the page text can be used to build the lexicon."""
    return F.regexp_replace(html, "<[^<>]*>", " ")


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        return F.struct(
            F.lit(name).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("verdict"),
        )

    def matches_rule(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), -len(rule.host))
    )
    cases = (
        F.when(matches_rule(rule), build_result(rule.name, rule.verdict))
        for rule in rules_by_precedence
    )
    return F.coalesce(*cases, build_result(None, None))


def _extract_names(field: str) -> Column:
    names = extract_letter_runs(F.col(field))
    return F.transform(
        names, lambda name: F.struct(F.lit(field).alias("field"), name.alias("name"))
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in ("block", "allow")
    ]


def _compute_name_weights(
    names_df: DataFrame, lexicon_df: DataFrame, smoothing: float
) -> DataFrame:
    """Return the `weight` that the words of each (`field`, `name`) pair add to the log odds of blocking."""
    name_counts_df = materialize(
        names_df.groupBy("field", "name").agg(*_class_counts())
    )
    segmented_df = name_counts_df.join(
        segment_names(name_counts_df, lexicon_df), "name"
    )
    tokens_df = materialize(
        segmented_df.withColumn("word", F.explode("words")).drop("words")
    )
    word_counts_df = tokens_df.groupBy("field", "word").agg(
        F.sum("block").alias("block"), F.sum("allow").alias("allow")
    )
    vocab_df = materialize(word_counts_df.filter("block + allow > 0"))
    vocab_size, n_blocked, n_allowed = vocab_df.agg(
        F.count("*"), F.sum("block"), F.sum("allow")
    ).first()

    def log_likelihood(verdict: str, n_tokens: int | None) -> Column:
        return F.log(F.col(verdict) + smoothing) - F.log(
            F.lit((n_tokens or 0) + smoothing * vocab_size)
        )

    weight = (
        log_likelihood("block", n_blocked) - log_likelihood("allow", n_allowed)
    ).cast(_WEIGHT_TYPE)
    model_df = broadcast_if_small(
        vocab_df.select("field", "word", weight.alias("weight")), vocab_size
    )
    return (
        tokens_df.join(model_df, ["field", "word"])
        .groupBy("field", "name")
        .agg(F.sum("weight").alias("weight"))
    )
