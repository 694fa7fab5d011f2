"""Exact frequent itemset mining for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from orderloom.operators.columns import force_repartition, union_all
from orderloom.operators.joins import lookup, disable_broadcast
from orderloom.sources.scratch import materialize

# Each deferred basket costs one lookup per candidate pair.
_MAX_DEFERRED_ITEMS = 4


def _collect_item_lists(members: DataFrame, *group_cols: str) -> DataFrame:
    return members.groupBy(*group_cols).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _generate_pairs_within_lists(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.select("items", posexplode("items").alias("index", "item_a"))
    return exploded.select(
        "item_a",
        explode(F.slice("items", col("index") + 2, F.size("items"))).alias("item_b"),
    )


def _generate_pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate item pairs across different tiles of a basket. Each tile pair is an independent unit of work."""
    tile = col("tile")
    last_tile = col("tiles") - 1
    join_keys = ["basket", "low", "high"]
    left = tiles.where(tile < last_tile).select(
        "basket", tile, explode(sequence(tile + 1, last_tile)), "items"
    )
    right = tiles.where(tile > 0).select(
        "basket", explode(sequence(lit(0), tile - 1)), tile, "items"
    )
    left = force_repartition(left.toDF(*join_keys, "ones"), *join_keys)
    right = force_repartition(right.toDF(*join_keys, "others"), *join_keys)
    tile_pairs = left.join(disable_broadcast(right), join_keys)
    pairs = tile_pairs.withColumn("one", explode("ones")).withColumn(
        "other", explode("others")
    )
    return pairs.select(
        least("one", "other").alias("item_a"), greatest("one", "other").alias("item_b")
    )


class Baskets:
    """Item baskets built from (basket, item) rows. Duplicate rows are ignored.

    ``tile_size`` is the approximate maximum length of an item list used to generate pairs. It does not affect results.
    """

    def __init__(
        self, df: DataFrame, basket_col: str, item_col: str, tile_size: int = 128
    ):
        self.tile_size = tile_size
        self.members = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct(),
            "baskets",
        )
        self.item_counts = self.members.groupBy("item").count()
        self._sizes = self.members.groupBy("basket").agg(count("*").alias("size"))
        self.count, self._wide_count = self._sizes.agg(
            count("*"), count_if(col("size") > tile_size)
        ).first()

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the pairs ``item_a`` < ``item_b`` found in at least ``min_count`` baskets, with their ``count``."""
        frequent_items = self.item_counts.where(col("count") >= min_count).select(
            "item"
        )
        members = lookup(self.members, frequent_items, "item", "left_semi")
        if self._wide_count:
            counts = self._count_with_wide_baskets(members, min_count)
        else:
            counts = (
                _generate_pairs_within_lists(_collect_item_lists(members, "basket"))
                .groupBy("item_a", "item_b")
                .count()
            )
        return counts.where(col("count") >= min_count)

    def _count_with_wide_baskets(self, members: DataFrame, min_count: int) -> DataFrame:
        """Count pairs without enumerating every pair in the largest baskets.

        For each item, its few largest wide baskets (fewer than ``min_count``) are deferred. A frequent pair is still
        generated as a candidate from its smallest common basket, so deferred baskets only need to be probed for the
        candidates. The remaining items of a wide basket are split into tiles to distribute the work across the cluster.
        """
        wide_sizes = materialize(
            self._sizes.where(col("size") > self.tile_size), "wide-baskets"
        )
        narrow_members = lookup(members, wide_sizes, "basket", "left_anti")
        wide_members = materialize(
            lookup(members, wide_sizes, "basket", "inner"), "wide-members"
        )

        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        ranked = wide_members.withColumn("rank", row_number().over(size_window))
        deferred = ranked.where(
            col("rank") <= min(min_count - 1, _MAX_DEFERRED_ITEMS)
        ).select("basket", "item")
        remaining = wide_members.join(deferred, ["basket", "item"], "left_anti")
        remaining = remaining.withColumn("tiles", ceil(col("size") / self.tile_size))
        tiles = _collect_item_lists(
            remaining.withColumn("tile", pmod(xxhash64("item"), "tiles")),
            "basket",
            "tiles",
            "tile",
        )
        pairs = union_all(
            [
                _generate_pairs_within_lists(
                    _collect_item_lists(narrow_members, "basket")
                ),
                _generate_pairs_within_lists(tiles),
                _generate_pairs_across_tiles(tiles),
            ]
        )

        candidates = pairs.groupBy("item_a", "item_b").count()
        deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
        for side in "ab":
            candidates = lookup(
                candidates,
                deferred_by_item.toDF(f"item_{side}", f"held_{side}"),
                f"item_{side}",
            )
        deferred_baskets = array_union(
            coalesce("held_a", array()), coalesce("held_b", array())
        )
        probes = candidates.where(col("count") + F.size(deferred_baskets) >= min_count)
        probes = probes.select(
            "item_a", "item_b", "count", explode_outer(deferred_baskets).alias("basket")
        )
        for side in "ab":
            membership = wide_members.select(
                "basket",
                col("item").alias(f"item_{side}"),
                lit(True).alias(f"has_{side}"),
            )
            probes = lookup(probes, membership, ["basket", f"item_{side}"])
        total_count = F.max("count") + count_if(col("has_a") & col("has_b"))
        return probes.groupBy("item_a", "item_b").agg(total_count.alias("count"))

    def frequent_itemsets(self, min_count: int, max_size: int) -> DataFrame:
        """Return each sorted ``itemset`` of 2 to ``max_size`` items with a basket ``count`` of at least ``min_count``.

        Itemsets are extended one item at a time. Only frequent itemsets are extended, and only with items that form a
        frequent pair with every member. Item lists contain only frequent items, of which there are at most
        (memberships / ``min_count``). If ``min_count`` is a fixed fraction of the basket count, the lists therefore do
        not grow with the data.
        """
        pairs = materialize(self.frequent_pairs(min_count), "pairs")
        levels = [pairs.select(array("item_a", "item_b").alias("itemset"), "count")]
        extensions = pairs.groupBy(col("item_a").alias("item")).agg(
            collect_list("item_b").alias("partners")
        )

        def extend_itemsets(itemsets: DataFrame) -> DataFrame:
            return lookup(
                itemsets.withColumn("item", explode("items")), extensions, "item"
            ).select(
                concat("itemset", array("item")).alias("itemset"),
                array_intersect("partners", "items").alias("items"),
                "count",
            )

        paired_items = levels[0].select(explode("itemset").alias("item")).distinct()
        item_lists = _collect_item_lists(
            lookup(self.members, paired_items, "item", "left_semi"), "basket"
        )
        list_counts = item_lists.where(F.size("items") > 2).groupBy("items").count()
        itemsets = extend_itemsets(
            extend_itemsets(list_counts.withColumn("itemset", array()))
        )
        for size in range(3, max_size + 1):
            itemsets = (
                materialize(extend_itemsets(itemsets), "itemsets")
                if size < max_size
                else extend_itemsets(itemsets)
            )
            counts = itemsets.groupBy("itemset").agg(F.sum("count").alias("count"))
            levels.append(counts.where(col("count") >= min_count))
            itemsets = lookup(
                itemsets, levels[-1].select("itemset"), "itemset", "left_semi"
            )
        return union_all(levels)
