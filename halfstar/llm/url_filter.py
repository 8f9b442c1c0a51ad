"""Allow or block URLs using explicit domain rules, falling back to mined association rules.

FP-growth finds the combinations of URL tokens associated with a verdict, as in Liu, Hsu and Ma,
"Integrating Classification and Association Rule Mining" (1998). Everything runs in the JVM.

FP-growth enumerates every subset of a frequent basket, which is intractable for a long URL with
many duplicates. It therefore runs on the shorter baskets from :mod:`~halfstar.llm.baskets`, which
preserve the same rules.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from halfstar.llm.baskets import build_item_baskets, expand_rule_tokens
from halfstar.operators.frames import repeat_rows, create_small_df, union_all
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_k
from halfstar.storage.scratch import materialize, materialize_with_metrics, tidies_up

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
RULE_SCHEMA = "anchor string, tokens array<string>, verdict string, confidence double, support long"


class DomainRule(NamedTuple):
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host() -> Column:
    """Extract the host of ``url`` (first ``://`` to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to a ``?`` or ``#``."""
    return _extract_url_part(2)


def url_tokens() -> Column:
    """Extract the distinct alphanumeric tokens of ``url``, prefixed as in ``host:example``."""

    def extract_tokens(group_index: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group_index)


@tidies_up
def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine association rules from ``tokens`` to ``verdict``, given ``url`` and ``verdict`` rows.

    A rule's ``support`` is the number of rows that match its tokens and verdict. It must reach both
    ``min_count`` and the fraction ``min_support`` of usable rows. Its ``confidence`` must reach
    ``min_confidence`` and exceed that of every parent rule (one with one token fewer). Both metrics
    are computed over full URLs. Its ``anchor`` is its rarest token.

    Rows with no tokens or with a verdict other than allow or block are skipped, and duplicate rows
    are each counted. Returns no rules if there are too few rows.
    """
    tokenised = labelled.select(url_tokens().alias("held"), "verdict")
    valid_urls = tokenised.filter(
        col("verdict").isin(ALLOW, BLOCK) & (size("held") > 0)
    )
    urls_with_id = valid_urls.withColumn("number", monotonically_increasing_id())
    urls, metrics = materialize_with_metrics(urls_with_id, urls=count("*"))
    support_threshold = max(min_count, math.ceil(min_support * metrics["urls"]), 1)
    postings = urls.select("number", "verdict", explode("held").alias("anchor"))
    frequent_tokens = materialize(
        postings.groupBy("anchor").count().filter(col("count") >= support_threshold)
    )
    if frequent_tokens.isEmpty():
        return create_small_df(labelled.sparkSession, [], RULE_SCHEMA)

    # Infrequent tokens cannot appear in any rule, so drop them from the baskets.
    by_url = lookup(postings, frequent_tokens, ["anchor"], "inner").groupBy(
        "number", "verdict"
    )
    token_sets = by_url.agg(sort_array(collect_list("anchor")).alias("held"))
    basket_counts = materialize(
        token_sets.groupBy("held", col("verdict").alias("label")).count()
    )
    baskets, items = build_item_baskets(basket_counts, support_threshold)
    proposed = expand_rule_tokens(
        _mine_with_fp_growth(baskets, support_threshold, min_confidence), items
    )
    candidates = materialize(
        _anchor_on_rarest_token(
            _with_parent_rules(materialize(proposed)), frequent_tokens
        )
    )
    rules = _measured(candidates, basket_counts).filter(
        col("confidence") >= min_confidence
    )
    return materialize(_prune_redundant_rules(materialize(rules)))


def _mine_with_fp_growth(
    baskets: DataFrame, support_threshold: int, min_confidence: float
) -> DataFrame:
    """Return the ``items`` and ``verdict`` of rules more confident than all their parent rules."""
    baskets, metrics = materialize_with_metrics(baskets, rows=F.sum("count"))
    transactions = repeat_rows(baskets, col("count"), "copy").select("items")
    itemsets = (
        FPGrowth(minSupport=(support_threshold - 0.5) / metrics["rows"])
        .fit(transactions)
        .freqItemsets
    )
    verdicts = lit([ALLOW, BLOCK])
    split_itemsets = itemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    )
    # At most three itemsets share an antecedent, and the one without a verdict is most frequent.
    confidence = col("freq") / F.max("freq").over(Window.partitionBy("tokens"))
    rules = split_itemsets.withColumns(
        {"confidence": confidence, "is_proposed": lit(True)}
    ).dropna()
    strong_rules = rules.filter(
        (size("tokens") > 0) & (col("confidence") >= min_confidence)
    )
    pruned_rules = _prune_redundant_rules(materialize(strong_rules))
    return materialize(pruned_rules.select(col("tokens").alias("items"), "verdict"))


def _with_parent_rules(proposed: DataFrame) -> DataFrame:
    """Add each rule's parent rules and deduplicate, flagging the originals as ``is_proposed``."""
    parent_rules = proposed.filter(size("tokens") > 1).select(
        _explode_parent_tokens().alias("tokens"), "verdict"
    )
    all_rules = union_all([proposed.withColumn("is_proposed", lit(True)), parent_rules])
    is_proposed = (count("is_proposed") > 0).alias("is_proposed")
    return materialize(all_rules.groupBy("tokens", "verdict").agg(is_proposed))


def _explode_parent_tokens() -> Column:
    return explode(transform("tokens", lambda token: array_remove("tokens", token)))


def _measured(rules: DataFrame, basket_counts: DataFrame) -> DataFrame:
    """Add ``confidence`` and ``support``, computed from the ``count`` of each distinct basket."""
    support = F.sum(when(col("label") == col("verdict"), col("count")))
    by_rule = _join_matching_rules(basket_counts, rules).groupBy(*rules.columns)
    return by_rule.agg(
        (support / F.sum("count")).alias("confidence"), support.alias("support")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``held`` tokens.

    ``anchor`` is the join key and acts as an inverted index: a row is compared only with rules
    anchored at one of its tokens.
    """
    candidates = lookup(
        df.withColumn("anchor", explode("held")), rules, ["anchor"], "inner"
    )
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    parent_rules = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS rival"
    )
    proposed = rules.filter("is_proposed").drop("is_proposed")
    joined = lookup(
        proposed.withColumn("shorter", _explode_parent_tokens()),
        parent_rules,
        ["shorter", "verdict"],
    )
    with_parent_confidence = joined.groupBy(*proposed.columns).agg(
        F.max("rival").alias("rival")
    )
    return with_parent_confidence.filter("rival IS NULL OR confidence > rival").drop(
        "rival"
    )


def _anchor_on_rarest_token(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    postings = rules.withColumn("anchor", explode("tokens"))
    with_counts = lookup(postings, token_counts, ["anchor"])
    rarest = top_k(with_counts, ["tokens", "verdict"], ["count", "anchor"], 1)
    return rarest.select("anchor", *rules.columns)


@tidies_up
def judge_urls(
    pages: DataFrame,
    listed: Sequence[DomainRule],
    mined: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each ``url``, adding ``host, path, rule, mined_rule, confidence`` and ``verdict``.

    The longest matching rule in ``listed`` takes precedence and is recorded in ``rule``. Otherwise
    the highest-confidence match from :func:`mine_rules` applies, falling back to ``default``. Ties
    are broken by longer host (listed rules) or higher support (mined rules), then in favour of
    block.

    A URL that is null or has no ``://`` gets an empty host and path and the default verdict. Each
    row is classified by its URL alone, and duplicate rows are preserved. Other columns are kept
    unless their names collide with the added ones. An empty input returns no rows.
    """
    df = pages.select(struct("*").alias("row"), "url")
    matches = materialize(
        _select_best_matches(materialize(pages.select("url").distinct()), mined)
    )
    df = lookup(df, matches, ["url"]).withColumns(
        {"host": url_host(), "path": url_path()}
    )
    df = df.withColumn("listed", _most_specific_domain_rule(listed))
    added_cols = {
        **{name: col(name) for name in ("host", "path", "mined_rule", "confidence")},
        "rule": col("listed.name"),
        "verdict": coalesce("listed.verdict", "verdict", lit(default)),
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in pages.drop(*added_cols).columns
    ]
    return df.select(
        *passthrough_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def _select_best_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    matches = _join_matching_rules(urls.withColumn("held", url_tokens()), rules)
    order_by = [desc("confidence"), desc("support"), desc("verdict"), "tokens"]
    best_matches = top_k(matches, ["url"], order_by, 1).withColumn(
        "mined_rule", array_join("tokens", " ")
    )
    return best_matches.select("url", "mined_rule", "confidence", "verdict")


def _most_specific_domain_rule(listed: Sequence[DomainRule]) -> Column:
    def precedence(rule: DomainRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: DomainRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(in_domain & col("path").startswith(rule.path), rule_struct)

    match_exprs = map(match_rule, sorted(listed, key=precedence, reverse=True))
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
