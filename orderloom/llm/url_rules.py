"""Filter pages by URL, applying hand-written site rules first, then association rules mined from labelled URLs."""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from orderloom.llm.corpus import ascii_lower, store
from orderloom.operators.joins import lookup

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_PARTS = ("host", "path", "query")
_AUTHORITY_PREFIX = "authority:"
_RULE_SCHEMA = (
    "tokens array<string>, index_token string, support long, confidence double"
)


def url_part(url: Column, part: str) -> Column:
    """Extract a URL's ``host`` (ASCII-lowercased), ``path`` or ``query``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    text = regexp_extract(
        coalesce(url, lit("")), _URL_PATTERN, _URL_PARTS.index(part) + 1
    )
    return ascii_lower(text) if part == "host" else text


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphanumeric tokens, ASCII-lowercased and prefixed by URL part, e.g. ``host:bet365``.

    The full host is also a token, e.g. ``authority:192.0.2.1``, since different hosts can split into the same tokens.
    """

    def tokenize_part(part: str) -> Column:
        words = regexp_extract_all(
            ascii_lower(url_part(url, part)), lit(r"[\p{L}\p{Nd}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    authority_token = array_remove(
        array(concat(lit(_AUTHORITY_PREFIX), url_part(url, "host"))), _AUTHORITY_PREFIX
    )
    return array_distinct(concat(authority_token, *map(tokenize_part, _URL_PARTS)))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``basket``.

    The rules form an inverted index with only their rarest token as the join key, which limits false candidates.
    """
    probes = baskets.withColumn("index_token", explode("basket"))
    return lookup(probes, rules, "index_token", "inner").where(
        size(array_except("tokens", "basket")) == 0
    )


def _filter_frequent_tokens(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return each blocked row's ``basket`` filtered to ``frequent`` tokens, since only those can appear in a rule."""
    tokens = baskets.where("blocked").select("row", explode("basket").alias("token"))
    by_row = lookup(tokens, frequent, "token", "inner").groupBy("row")
    return by_row.agg(sort_array(collect_list("token")).alias("basket")).drop("row")


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth and return the itemsets that occur at least ``min_count`` times, as sorted ``tokens`` arrays."""
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.sparkSession.createDataFrame([], "tokens array<string>")
    model = FPGrowth(itemsCol="basket", minSupport=(min_count - 0.5) / n_baskets).fit(
        baskets
    )
    return store(
        model.freqItemsets.select(sort_array("items").alias("tokens")), "combinations"
    )


def _filter_by_support(
    combinations: DataFrame, baskets: DataFrame, frequent: DataFrame, min_count: int
) -> DataFrame:
    """Return the itemsets with ``support`` of at least ``min_count``, and how many ``allowed`` URLs contain each."""
    token_counts = lookup(
        combinations.select("tokens", explode("tokens").alias("token")),
        frequent,
        "token",
    )
    rarest_token = F.min(struct("count", "token"))["token"].alias("index_token")
    candidates = store(token_counts.groupBy("tokens").agg(rarest_token), "candidates")
    agg_exprs = count_if("blocked").alias("support"), count_if(~col("blocked")).alias(
        "allowed"
    )
    itemset_counts = (
        _match_rules(baskets, candidates)
        .groupBy("tokens", "index_token")
        .agg(*agg_exprs)
    )
    return store(itemset_counts.where(col("support") >= min_count), "supported")


def _grow_itemsets(
    baskets: DataFrame, support_filter: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Mine ``baskets`` level-wise for frequent itemsets that can become rules, yielding one DataFrame per size.

    An extension is pruned if its new token excludes no allowed URL, since that token cannot raise the confidence of
    the itemset or any superset. Tokens that always co-occur are therefore never combined beyond pairs.
    """
    itemsets = support_filter(
        baskets.select(explode("basket").alias("token")).select(
            array("token").alias("tokens")
        )
    )
    while not itemsets.isEmpty():
        yield itemsets
        extension_tokens = F.filter("basket", lambda token: token > array_max("tokens"))
        candidates = _match_rules(
            baskets, itemsets.where(col("allowed") > 0)
        ).withColumn("token", explode(extension_tokens))
        candidates = candidates.select(
            array_append("tokens", col("token")).alias("tokens"),
            col("allowed").alias("before"),
        )
        candidates = store(candidates.distinct(), "steps")
        itemsets = (
            support_filter(candidates)
            .join(candidates, "tokens")
            .where(col("allowed") < col("before"))
            .drop("before")
        )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep only rules with higher confidence than every rule formed from a proper subset of their tokens."""
    subrules = _match_rules(
        rules.select(col("tokens").alias("basket"), col("confidence").alias("own")),
        rules,
    )
    redundant = subrules.where(
        (size("tokens") < size("basket")) & (col("confidence") >= col("own"))
    )
    return rules.join(
        redundant.select(col("basket").alias("tokens")), "tokens", "left_anti"
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_count: int = 3,
    min_confidence: float = 0.6,
    min_deviations: float = 4.0,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules that predict the boolean ``blocked`` label from the tokens of ``url``.

    Each rule has ``tokens``, ``support`` (the number of blocked URLs containing all of them) and ``confidence`` (the
    fraction of matching labelled URLs that are blocked). Support must reach both ``min_count`` and the ``min_support``
    fraction of labelled rows. A rule is pruned if its confidence is below ``min_confidence`` or no higher than that of
    a more general rule. Among thousands of itemsets some have high confidence by chance, so support must also be at
    least ``min_deviations`` standard deviations above its expected value if labels were independent of the URL.

    FP-growth enumerates every subset of a frequent basket, so URLs with more than ``basket_tokens`` frequent tokens
    are mined level-wise instead. This threshold bounds the cost and does not affect the resulting rules.

    Rows with a null label are ignored, duplicate rows are each counted, and too few labels produce no rules.
    """
    baskets = labelled.where(col("blocked").isNotNull()).select(
        url_tokens(col("url")).alias("basket"), "blocked"
    )
    baskets = store(baskets.withColumn("row", monotonically_increasing_id()), "baskets")
    n_labelled, n_blocked = baskets.agg(count("*"), count_if("blocked")).first()
    min_count = max(min_count, math.ceil(min_support * n_labelled), 1)
    if n_blocked < min_count:
        return labelled.sparkSession.createDataFrame([], _RULE_SCHEMA)

    by_token = baskets.select(explode("basket").alias("token"), "blocked").groupBy(
        "token"
    )
    frequent = by_token.agg(
        count("*").alias("count"), count_if("blocked").alias("support")
    )
    frequent = store(
        frequent.where(col("support") >= min_count).drop("support"), "tokens"
    )
    blocked_baskets = store(_filter_frequent_tokens(baskets, frequent), "parts")
    is_long = size("basket") > basket_tokens

    support_filter = partial(
        _filter_by_support, baskets=baskets, frequent=frequent, min_count=min_count
    )
    fp_itemsets = support_filter(
        _mine_frequent_itemsets(blocked_baskets.where(~is_long), min_count)
    )
    itemsets = reduce(
        DataFrame.unionByName,
        _grow_itemsets(blocked_baskets.where(is_long).distinct(), support_filter),
        fp_itemsets,
    )

    n_urls = col("support") + col("allowed")
    base_rate = n_blocked / n_labelled
    significance_threshold = n_urls * base_rate + min_deviations * sqrt(
        n_urls * base_rate * (1 - base_rate)
    )
    rules = itemsets.where(col("support") >= significance_threshold).withColumn(
        "confidence", col("support") / n_urls
    )
    rules = store(
        rules.where(col("confidence") >= min_confidence).drop("allowed").distinct(),
        "rules",
    )
    return store(_prune_redundant_rules(rules), "rules")


def _match_site_rule(site_rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, breaking ties by ascending code point order."""

    def matches(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return concat(lit("."), "host").endswith(f".{host}") & col("path").startswith(
            slash + path
        )

    longest_first = sorted(site_rules, key=lambda rule: (-len(rule), rule))
    return coalesce(
        *[when(matches(rule), rule) for rule in longest_first], lit(None).cast("string")
    )


def classify_urls(
    pages: DataFrame, site_rules: Mapping[str, str], block_rules: DataFrame
) -> DataFrame:
    """Classify each row's ``url`` as allow or block in a ``verdict`` column.

    ``site_rules`` is a small mapping from rules like ``example.org/es/`` to verdicts. A rule matches URLs on its host
    or any subdomain by path prefix. The longest match is stored in ``rule`` and determines the verdict. Otherwise, a
    URL is blocked if it matches any of the ``block_rules`` from ``mine_block_rules``. ``mined_rule`` is the match with
    the highest confidence; ties are broken by higher support, then by tokens in descending code point order.

    Also adds ``host`` and ``path``. Existing columns with these names are replaced. A null or malformed URL has an
    empty host and path and is allowed. Duplicate rows get the same verdict, and empty input gives empty output.
    """
    baskets = (
        pages.select("url").distinct().withColumn("basket", url_tokens(col("url")))
    )
    best_rule = F.max(struct("confidence", "support", "tokens")).alias("mined_rule")
    matched = store(
        _match_rules(baskets, block_rules).groupBy("url").agg(best_rule), "matches"
    )

    site_blocklist = [
        rule for rule, verdict in site_rules.items() if verdict == "block"
    ]
    is_blocked = when(isnull("rule"), col("mined_rule").isNotNull()).otherwise(
        col("rule").isin(site_blocklist)
    )
    return (
        lookup(pages.drop("mined_rule"), matched, "url")
        .withColumns({part: url_part(col("url"), part) for part in ("host", "path")})
        .withColumn("rule", _match_site_rule(site_rules))
        .withColumn("verdict", when(is_blocked, "block").otherwise("allow"))
    )
