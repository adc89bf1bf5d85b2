"""Fact-to-dimension joins on composite string keys.

The joins differ in how they handle key case and unmatched rows. The dimension table is measured
first. If it is within the broadcast limit, the fact table is never shuffled, so key skew has no
cost. Otherwise, hot keys are salted.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
)

from placemill.functions.keys import key_part
from placemill.operators.small_tables import skew_safe_join

REGION_KEY = ["country", "region_code"]


@dataclass(frozen=True)
class JoinKeyRule:
    """Which key columns are upper-cased on each side, and whether an all-empty key can match."""

    fold_fact: Collection[str]
    fold_dim: Collection[str]
    blank_matches: bool = True

    def can_match(self, on: Sequence[str]) -> Column:
        """Return a condition that is true for normalized keys that are eligible to match."""
        return lit(True) if self.blank_matches else concat(*on) != ""


def build_join_key_rules(on: Sequence[str]) -> dict[str, JoinKeyRule]:
    """Return the rules for the three joins below. The first key column must be the country."""
    return {
        "city_country": JoinKeyRule(fold_fact=on[:1], fold_dim=()),
        "both_countries": JoinKeyRule(fold_fact=on[:1], fold_dim=on[:1]),
        "whole_key": JoinKeyRule(fold_fact=on, fold_dim=on, blank_matches=False),
    }


def normalize_keys(
    df: DataFrame, keys: Sequence[str], fold: Collection[str] | None = None
) -> DataFrame:
    """Replace nulls in ``keys`` with ``''`` and upper-case the ``fold`` columns (default: all)."""
    return df.withColumns(
        {key: key_part(key, fold is None or key in fold) for key in keys}
    )


def join_with_key_rule(
    fact: DataFrame, dim: DataFrame, on: Sequence[str], rule: JoinKeyRule, how: str
) -> DataFrame:
    """Run an ``inner`` or ``left`` join using ``rule``. Duplicate keys on either side fan out."""
    normalized_dim = normalize_keys(dim, on, rule.fold_dim).filter(rule.can_match(on))
    joined = skew_safe_join(
        normalize_keys(fact, on, rule.fold_fact), normalized_dim, on, how
    )
    return joined.select(*on, *[name for name in joined.columns if name not in on])


def lookup_left(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    label: str,
    default: str = "",
    rule: str = "city_country",
) -> DataFrame:
    """Left join ``label`` from ``dim``, fill nulls with ``default`` and add a ``matched`` flag.

    By default only the first key column of ``fact`` is upper-cased; ``dim`` keeps its case.
    """
    labels = dim.select(*on, label, lit(True).alias("matched"))
    return join_with_key_rule(
        fact, labels, on, build_join_key_rules(on)[rule], "left"
    ).withColumns(
        {label: coalesce(label, lit(default)), "matched": col("matched").isNotNull()}
    )


def lookup_inner(
    fact: DataFrame, dim: DataFrame, on: Sequence[str], label: str
) -> DataFrame:
    """Inner join ``label`` from ``dim``. Only the first key column is case-insensitive."""
    return join_with_key_rule(
        fact,
        dim.select(*on, label),
        on,
        build_join_key_rules(on)["both_countries"],
        "inner",
    )


def enrich_join(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join case-insensitively on all key columns. All-empty keys never match."""
    return join_with_key_rule(
        fact, dim, on, build_join_key_rules(on)["whole_key"], "inner"
    )


def count_key_variants(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows (``n_rows``) and raw variants (``n_spellings``) of each normalized key."""
    raw_key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return (
        normalize_keys(raw_key_counts, keys)
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_spellings"))
    )


def audit_join_rules(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Compute match statistics for each rule in :func:`build_join_key_rules` from key counts.

    Each table is scanned once, and the join itself is never executed.
    """
    rules = build_join_key_rules(on)

    def count_keys_by_rule(df: DataFrame, is_fact: bool) -> DataFrame:
        variants = []
        for name, rule in rules.items():
            fold = rule.fold_fact if is_fact else rule.fold_dim
            key = array(*[key_part(column, column in fold) for column in on])
            can_match = rule.can_match(on).alias("ok")
            variants.append(
                struct(lit(name).alias("rule"), key.alias("key"), can_match)
            )
        key_counts = normalize_keys(df.groupBy(*on).count(), on, fold=())
        return key_counts.select(
            inline(array(*variants)),
            (col("count") if is_fact else lit(0)).alias("facts"),
            (lit(0) if is_fact else col("count")).alias("dims"),
        )

    # Add a zero-count row per rule so that every rule is reported even for empty tables.
    placeholder_rows = fact.sparkSession.range(1).select(
        explode(lit(list(rules))).alias("rule"),
        lit(0).alias("facts"),
        lit(0).alias("dims"),
    )
    counts_per_key = (
        count_keys_by_rule(fact, True)
        .unionByName(count_keys_by_rule(dim, False))
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("rule", "key", "ok")
        .agg(F.sum("facts").alias("facts"), F.sum("dims").alias("dims"))
    )
    fact_count = col("facts")
    dim_count = col("dims")
    is_matched = col("ok") & (fact_count > 0) & (dim_count > 0)

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return counts_per_key.groupBy("rule").agg(
        sum_if(is_matched, fact_count * dim_count).alias("n_pairs"),
        sum_if(is_matched, fact_count).alias("n_matched"),
        sum_if(~is_matched, fact_count).alias("n_unmatched"),
        sum_if(is_matched & (dim_count > 1), fact_count).alias("n_ambiguous"),
        sum_if(~is_matched, dim_count).alias("n_unused_regions"),
    )
