"""Quality rules with adaptive thresholds per language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillwise.llm import quantiles
from tillwise.llm.batches import ColumnArrays, add_columns, text_column
from tillwise.llm.signals import COUNTS_SCHEMA, count_signals
from tillwise.llm.steps import salted_join, materialize, stored_job
from tillwise.llm.texts import Texts, Words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """An outlier check on a ratio of signal counts, based on the quartiles of the document's group.

    `min_spread` is a lower bound on the interquartile range (IQR). Without it, a group in which
    few documents contain symbols would reject a document for a single ampersand.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return try_divide(self.numerator, self.denominator)


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=1.0, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.04),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.15),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


def apply_rules(
    docs: DataFrame, thresholds: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the columns from `add_signal_counts`, plus `base_failed`, `failed_rules` and `kept`.

    `base_failed` flags texts that fail the fixed length or repetition checks, including null and
    empty texts. Other rows are kept unless they fail a rule for their `lang` and `source`.
    `thresholds` defaults to `fit_thresholds(docs)`; groups missing from it pass every rule.
    Rows are evaluated individually regardless of id, and duplicate rows are all counted.
    """
    thresholds = fit_thresholds(docs, rules) if thresholds is None else thresholds
    lookup = thresholds.select(_group_key().alias("group"), "size", "limits")
    with_counts = add_signal_counts(docs).drop("base_failed", "failed_rules", "kept")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    rows = with_counts.select(
        struct("*").alias("row"),
        _group_key().alias("group"),
        xxhash64("doc_id", spark_partition_id()).alias("draw"),
        _rule_value_map(rules).alias("values"),
        ((col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
    )

    def is_out_of_bounds(rule: Column, value: Column) -> Column:
        limits = try_element_at("limits", rule)
        return (value < limits["low"]) | (value > limits["high"])

    return (
        salted_join(rows, lookup, ["group"], "draw", "left")
        .withColumn("failed_rules", map_keys(map_filter("values", is_out_of_bounds)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .select("row.*", "base_failed", "failed_rules", "kept")
    )


def add_signal_counts(docs: DataFrame) -> DataFrame:
    """Add the counts computed by `signals.count_signals` for each text."""
    return add_columns(docs, COUNTS_SCHEMA, _count, text_column())


@stored_job
def fit_thresholds(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Compute the group `size` and per-rule `limits` (`low`, `high`) for each `lang` and `source`.

    Limits lie `iqr_multiplier` IQRs outside the group's quartiles, ignoring texts with no words.
    Unlike a fixed percentile cutoff, this drops nothing from a clean source. Groups smaller than
    `min_group_size` fall back to their language's merged sketch. Null is a valid language or source.
    """
    values = add_signal_counts(docs).select(
        col("lang").cast("string"),
        col("source").cast("string"),
        explode(_rule_value_map(rules)).alias("rule", "value"),
    )
    sketches = materialize(
        quantiles.build_sketches(values, ["lang", "source", "rule"], "value")
    )
    by_source = _compute_rule_bounds(
        sketches, ["lang", "source"], rules, iqr_multiplier
    )
    by_language = _compute_rule_bounds(
        quantiles.merge(sketches, ["lang", "rule"]), ["lang"], rules, iqr_multiplier
    )

    language_key = array("lang").alias("language")
    fallback_limits = materialize(
        by_language.select(language_key, "size", col("limits").alias("pooled"))
    )
    groups = by_source.select("*", language_key).withColumnRenamed("size", "own_size")
    limits = when(col("own_size") >= min_group_size, col("limits")).otherwise(
        col("pooled")
    )
    return salted_join(groups, fallback_limits, ["language"], "source").select(
        "lang", "source", col("own_size").alias("size"), limits.alias("limits")
    )


def _compute_rule_bounds(
    sketches: DataFrame, keys: list[str], rules: Sequence[Rule], iqr_multiplier: float
) -> DataFrame:
    q1, q3 = col("lower"), col("upper")

    def build_limits(rule: Rule) -> Column:
        margin = iqr_multiplier * greatest(q3 - q1, lit(rule.min_spread))
        low = q1 - margin if rule.two_sided else lit(0.0)
        limits = struct(low.alias("low"), (q3 + margin).alias("high"))
        return when(col("rule") == rule.name, limits)

    entries = collect_list(struct("rule", coalesce(*map(build_limits, rules))))
    return (
        quantiles.estimate_quantiles(
            sketches, [*keys, "rule"], {"lower": 0.25, "upper": 0.75}
        )
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), map_from_entries(entries).alias("limits"))
    )


def _rule_value_map(rules: Sequence[Rule]) -> Column:
    return create_map(
        *(column for rule in rules for column in (lit(rule.name), rule.value()))
    )


def _group_key() -> Column:
    """Combine language and source into a null-safe join key."""
    return array(col("lang").cast("string"), col("source").cast("string"))


def _count(text: pa.Array) -> ColumnArrays:
    texts = Texts.of(text)
    words = Words.of(texts)
    return count_signals(texts, words, words.spellings.distinct()[1])
