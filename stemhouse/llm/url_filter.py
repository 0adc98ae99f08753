"""URL filtering with allowlist and blocklist rules, plus association rules mined from labels.

Everything runs in native Spark. FP-growth finds token itemsets that are frequent among bad URLs,
and those with enough support and confidence become block rules. Rules are matched through an
inverted index keyed on each rule's rarest token, so each URL joins to few non-matching rules.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stemhouse.llm.url_parts import url_host, url_path, url_query
from stemhouse.operators.shape import empty_dataframe, unique_column_name
from stemhouse.storage.scratch import Materialized, Scratch

RULE_SCHEMA = "token string, items array<string>, support long, confidence double"


class ListedRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_tokens(url: Column | str) -> Column:
    """Return the distinct host, path and query tokens, e.g. `host:casino`. Numbers become `0`."""

    def tokenize_part(part: str, text: Column) -> Column:
        normalized = regexp_replace(lower(text), r"\d+", "0")
        tokens = regexp_extract_all(normalized, lit(r"\p{L}+|0"), 0)
        return transform(tokens, lambda token: concat(lit(f"{part}:"), token))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return array_distinct(
        concat(*(tokenize_part(part, text) for part, text in parts.items()))
    )


def longest_matching_rule(
    listed_rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    """Return the `rule` and `verdict` of the longest matching listed rule, or null if none."""
    longest_first = sorted(
        listed_rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    match_exprs = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in longest_first
    )
    return coalesce(*match_exprs, lit(None)).cast("struct<rule:string,verdict:string>")


def mine_block_rules(
    labelled_urls: DataFrame,
    scratch: Scratch,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine block rules (`items`, `support`, `confidence`, `token`) from `url` and boolean `bad`.

    A rule's items must co-occur in at least `min_urls` bad URLs and at least a `min_support`
    fraction of all bad URLs. At least `min_confidence` of the matching labelled URLs must be bad,
    and the rule must be minimal: no proper subset is also a rule. Rows with nulls are ignored, and
    URLs are deduplicated, counting as bad if any of their rows is labelled bad.

    The search is exhaustive and prunes only what cannot affect the result. Tokens that are rules on
    their own or occur in all good URLs are excluded from longer rules, and tokens that occur in the
    same URLs are grouped as one item. Runtime scales with the number of frequent itemsets of the
    remaining tokens, which can double with each such token that enough bad URLs share.
    """
    deduplicated = (
        labelled_urls.select("url", "bad")
        .dropna()
        .groupBy("url")
        .agg(F.max("bad").alias("bad"))
    )
    tokenized = scratch.hold(
        deduplicated.withColumn("tokens", url_tokens("url")), bad=count_if("bad")
    )
    examples = tokenized.rows
    min_count = max(min_urls, math.ceil(min_support * tokenized.metrics["bad"]), 1)
    if tokenized.metrics["bad"] < min_count:
        return empty_dataframe(labelled_urls.sparkSession, RULE_SCHEMA)

    postings = examples.select("url", "bad", explode("tokens").alias("token"))
    # Represent each token's URL set by a 128-bit hash, as the set can be too large for one row.
    digest = array(*(bit_xor(xxhash64(lit(seed), "url")) for seed in range(2)))
    frequent_tokens = scratch.hold(
        postings.groupBy("token")
        .agg(
            count_if("bad").alias("support"),
            count("*").alias("urls"),
            digest.alias("digest"),
        )
        .filter(col("support") >= min_count)
        .withColumn("confidence", col("support") / col("urls"))
    ).rows
    is_rule = col("confidence") >= min_confidence
    rules = frequent_tokens.filter(is_rule).select(
        "token", array("token").alias("items"), "support", "confidence"
    )
    in_all_good_urls = (
        col("urls") - col("support") == tokenized.count - tokenized.metrics["bad"]
    )
    token_groups = scratch.hold(
        frequent_tokens.filter(~is_rule & ~in_all_good_urls)
        .groupBy("support", "urls", "digest")
        .agg(F.min("token").alias("token"), collect_list("token").alias("members"))
    ).as_join_side()
    baskets = scratch.hold(
        postings.join(token_groups.select("token"), "token")
        .groupBy("url", "bad")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .filter(size("tokens") > 1),
        bad=count_if("bad"),
    )
    if baskets.metrics["bad"] >= min_count:
        itemsets = _mine_minimal_itemsets(
            baskets, token_groups, min_count, min_confidence, scratch
        )
        rules = rules.unionByName(
            _expand_grouped_rules(itemsets, token_groups, scratch)
        )
    return scratch.hold(rules).rows


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `verdict` and `mined_rule`.

    The longest matching listed rule takes precedence, with ties broken by the longer host and then
    list order. If none matches, a URL is blocked when it contains all items of a mined rule.
    `mined_rule` holds the match with the highest confidence. All rows are preserved, including
    duplicates. A URL that is null or has no `://` gets an empty host and path, matches no rule and
    is allowed.
    """
    url_col, mined_col, listed_col = (
        unique_column_name(pages, name) for name in ("hit_url", "hit", "fitting")
    )
    best_rule_items = F.max(struct("confidence", "support", "items"))["items"]
    mined_matches = scratch.hold(
        _matches(pages.select("url", url_tokens("url").alias("tokens")), mined_rules)
        .groupBy(col("url").alias(url_col))
        .agg(array_join(best_rule_items, " & ").alias(mined_col))
    )
    mined_verdict = when(col(mined_col).isNull(), "allow").otherwise("block")
    verdict_columns = {
        "rule": col(listed_col)["rule"],
        "verdict": coalesce(col(listed_col)["verdict"], mined_verdict),
        "mined_rule": col(mined_col),
    }
    return (
        pages.join(mined_matches.as_join_side(), col("url") == col(url_col), "left")
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn(
            listed_col, longest_matching_rule(listed_rules, col("host"), col("path"))
        )
        .withColumns(verdict_columns)
        .drop(url_col, mined_col, listed_col)
    )


def _mine_minimal_itemsets(
    baskets: Materialized,
    token_groups: DataFrame,
    min_count: int,
    min_confidence: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the minimal itemsets of two or more tokens with enough support and confidence."""
    fp_growth = FPGrowth(
        itemsCol="tokens", minSupport=(min_count - 0.5) / baskets.metrics["bad"]
    )
    itemsets = fp_growth.fit(baskets.rows.filter("bad")).freqItemsets.filter(
        size("items") > 1
    )
    candidates = scratch.hold(
        itemsets.select(
            sort_array("items").alias("items"), explode("items").alias("token")
        )
        .join(token_groups, "token")
        .groupBy("items")
        .agg(F.min(struct("urls", "token"))["token"].alias("token"))
    )
    basket_counts = baskets.rows.groupBy("tokens").agg(
        count_if("bad").alias("bad"), count("*").alias("urls")
    )
    confident_rules = scratch.hold(
        _matches(basket_counts, candidates.as_join_side())
        .groupBy("token", "items")
        .agg(
            F.sum("bad").alias("support"),
            (F.sum("bad") / F.sum("urls")).alias("confidence"),
        )
        .filter(col("confidence") >= min_confidence)
    )
    supersets = confident_rules.rows.select(col("items").alias("tokens"))
    subset_matches = _matches(supersets, confident_rules.as_join_side())
    redundant = (
        subset_matches.filter(size("items") < size("tokens"))
        .select("tokens")
        .toDF("items")
    )
    return confident_rules.rows.join(redundant, "items", "left_anti")


def _expand_grouped_rules(
    rules: DataFrame, token_groups: DataFrame, scratch: Scratch
) -> DataFrame:
    """Expand each rule into the Cartesian product of its token groups' `members`."""
    rarest_first = sort_array(collect_list(struct("urls", "token", "members")))[
        "members"
    ]
    choices = scratch.hold(
        rules.withColumn("token", explode("items"))
        .join(token_groups.select("token", "urls", "members"), "token")
        .groupBy("items", "support", "confidence")
        .agg(rarest_first.alias("choices")),
        longest=F.max(size("items")),
    )
    expanded = choices.rows
    item_cols = [f"item_{i}" for i in range(choices.metrics["longest"] or 1)]
    for i, item_col in enumerate(item_cols):
        expanded = expanded.withColumn(item_col, explode_outer(get("choices", i)))
    items = sort_array(array_compact(array(*item_cols))).alias("items")
    return expanded.select(
        col(item_cols[0]).alias("token"), items, "support", "confidence"
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose items are a subset of the row's `tokens`."""
    # Unlike explode, explode_outer adds no filter that would compute the tokens a second time.
    postings = df.withColumn("token", explode_outer("tokens"))
    return postings.join(rules, "token").filter(
        size(array_except("items", "tokens")) == 0
    )
