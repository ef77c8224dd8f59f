"""Exact frequent itemset mining that avoids a pair explosion on very large baskets.

A *narrow* basket has at most ``width`` items, so enumerating its pairs has a bounded cost per item. A *wide*
basket may contain the whole catalogue, so prefix filtering is applied: a pair with support of at least
``min_count`` is still generated at least once if each item skips its ``min_count - 1`` widest baskets. These
*deferred* baskets are only probed for candidate pairs generated elsewhere, at one lookup per pair. The remaining
items of wide baskets are paired in blocks of ``width``, distributed across the cluster. No basket or pair is dropped.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillroll.operators.frames import shuffle_task_count
from tillroll.operators.joins import (
    KeyLookup,
    broadcast_if_small,
    checkpoint_with_size,
    estimate_size_bytes,
)
from tillroll.workspace import checkpoint, checkpoint_with_metrics

NARROW_WIDTH = 256
# If an item has too many wide baskets to defer them all, its pairs are enumerated anyway. Deferring only this
# many keeps the counts exact and bounds the lookups per pair.
_MAX_DEFERRED = 8


class Baskets:
    """Baskets built from rows with non-null ``basket`` and ``item``, grouped by the ``scope`` columns.

    Set ``min_percent`` if only pairs that occur in at least that percentage of each item's baskets are needed.
    More baskets are then deferred, and pairs below that threshold may or may not be returned.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_count: int,
        *,
        min_percent: int = 0,
        scope: Sequence[str] = (),
        width: int = NARROW_WIDTH,
    ):
        self._min_count = min_count
        self._min_percent = min_percent
        self._width = width
        self._scope = list(scope)
        self._basket = [*scope, "basket"]
        self._pair = [*scope, "first", "second"]

        # Row counts, including duplicates, identify potentially wide baskets without collecting their items.
        observation = Observation()
        baskets = (
            rows.groupBy(*self._basket)
            .count()
            .observe(observation, count("*").alias("baskets"))
        )
        wide = baskets.filter(col("count") > width)
        wide, wide_metrics = checkpoint_with_metrics(
            wide, count=count("*"), size=estimate_size_bytes(wide)
        )
        self.count: int = observation.get["baskets"]
        self._wide_count = wide_metrics["count"]

        self._wide, self._wide_bytes = None, 0
        if self._wide_count:
            wide = broadcast_if_small(wide, wide_metrics["size"])
            self._wide = checkpoint(
                rows.select(*self._basket, "item")
                .join(wide, self._basket, "left_semi")
                .distinct()
            )
            rows = rows.join(wide, self._basket, "left_anti")
        self._narrow = checkpoint(
            rows.groupBy(*self._basket).agg(
                sort_array(collect_set("item")).alias("items")
            )
        )
        if self._wide is not None:
            self._wide, self._wide_bytes = checkpoint_with_size(
                self._holding_back(self._wide, wide_metrics["size"])
            )

    def item_counts(self) -> DataFrame:
        """Return the number of ``baskets`` that contain each ``item``."""
        return self._item_counts().drop("wide_baskets")

    def _item_counts(self) -> DataFrame:
        items = self._narrow.select(
            *self._scope, explode("items").alias("item"), lit(False).alias("is_wide")
        )
        if self._wide is not None:
            items = items.union(self._wide.select(*self._scope, "item", lit(True)))
        counts = count("*").alias("baskets"), count_if("is_wide").alias("wide_baskets")
        return items.groupBy(*self._scope, "item").agg(*counts)

    def frequent_pairs(self) -> DataFrame:
        """Return the item pairs (``first`` < ``second``) that co-occur in at least ``min_count`` ``baskets``."""
        pairs = (
            self._listed_pairs().groupBy(*self._pair).agg(count("*").alias("baskets"))
        )
        if self._wide is not None:
            # Prune candidates that could not reach minimum support even if every wide basket contained them.
            pairs = checkpoint(
                pairs.filter(col("baskets") + self._wide_count >= self._min_count)
            )
            deferred_pairs = self._held_back_pairs(pairs).select(
                *self._pair, lit(1).alias("baskets")
            )
            pairs = (
                pairs.unionByName(deferred_pairs)
                .groupBy(*self._pair)
                .agg(F.sum("baskets").alias("baskets"))
            )
        return pairs.filter(col("baskets") >= self._min_count)

    def holding(self, pairs: DataFrame, pair_bytes: int) -> DataFrame:
        """Return one row for each of the frequent ``pairs`` and each ``basket`` that contains it."""
        matched = self._listed_pairs().join(
            broadcast_if_small(pairs, pair_bytes), self._pair, "left_semi"
        )
        return (
            matched
            if self._wide is None
            else matched.unionByName(self._held_back_pairs(pairs))
        )

    def _holding_back(self, wide_items: DataFrame, basket_bytes: int) -> DataFrame:
        """Return one row per wide basket and item, with the basket's ``size`` and a deferral flag (``held``)."""
        item_keys = [*self._scope, "item"]
        basket_sizes = wide_items.groupBy(*self._basket).agg(count("*").alias("size"))
        counts = KeyLookup(
            self._item_counts().filter("wide_baskets > 0"),
            item_keys,
            weight="wide_baskets",
        )
        min_support = greatest(
            lit(self._min_count), expr(f"(baskets * {self._min_percent} + 99) DIV 100")
        )
        rank = row_number().over(
            Window.partitionBy(*item_keys).orderBy(desc("size"), "basket")
        )
        is_deferred = (col("wide_baskets") < min_support) | (
            rank <= least(min_support - 1, lit(_MAX_DEFERRED))
        )
        joined = counts.join_to(
            wide_items.join(
                broadcast_if_small(basket_sizes, basket_bytes), self._basket
            )
        )
        return joined.select(*self._basket, "item", "size", is_deferred.alias("held"))

    def _listed_pairs(self) -> DataFrame:
        """Return one row per basket and item pair, unless the basket is deferred for either item."""
        later_items = F.slice("items", col("at") + 2, size("items"))
        pairs = self._narrow.select(
            "*", posexplode("items").alias("at", "first")
        ).select(*self._basket, "first", explode(later_items).alias("second"))
        return (
            pairs if self._wide is None else pairs.unionByName(self._pairs_by_block())
        )

    def _pairs_by_block(self) -> DataFrame:
        blocks = (
            self._wide.filter(~col("held"))
            .withColumn("blocks", ceil(col("size") / self._width))
            .groupBy(
                *self._basket, "blocks", pmod(xxhash64("item"), "blocks").alias("block")
            )
            .agg(collect_list("item").alias("items"))
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        replicated_blocks = blocks.select(
            *self._basket, block_ids.alias("block"), col("items").alias("visitors")
        )
        join_keys = [*self._basket, "block"]
        return (
            replicated_blocks.repartition(
                shuffle_task_count(blocks.sparkSession), *join_keys
            )
            .join(blocks, join_keys)
            .withColumn("first", explode("visitors"))
            .select(*self._basket, "first", explode("items").alias("second"))
            .filter(col("first") < col("second"))
        )

    def _held_back_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return the occurrences of ``pairs`` that :meth:`_listed_pairs` skipped, one row per pair and basket."""

        def select_wide_items(side: str, *deferred_flags: bool) -> DataFrame:
            items = self._wide.filter(col("held").isin(*deferred_flags)).select(
                *self._basket, col("item").alias(side)
            )
            return broadcast_if_small(items, self._wide_bytes)

        def probe_deferred(side: str, other_side: str, *other_flags: bool) -> DataFrame:
            candidates = pairs.select(*self._pair).join(
                select_wide_items(side, True), [*self._scope, side]
            )
            return candidates.join(
                select_wide_items(other_side, *other_flags),
                [*self._basket, other_side],
                "left_semi",
            )

        return probe_deferred("first", "second", True, False).unionByName(
            probe_deferred("second", "first", False)
        )


def frequent_itemsets(
    rows: DataFrame, min_count: int, *, max_size: int, width: int = NARROW_WIDTH
) -> DataFrame:
    """Return the sorted itemsets of two to ``max_size`` ``items`` that occur in at least ``min_count`` ``baskets``.

    Itemsets with a given prefix are the frequent itemsets among the later items that co-occur with it, so each
    level is another frequent pair search over the projected baskets from the previous level.
    """
    scope: list[str] = []
    itemsets_by_size = []
    while True:
        baskets = Baskets(rows, min_count, scope=scope, width=width)
        pairs, pair_bytes = checkpoint_with_size(baskets.frequent_pairs())
        itemsets_by_size.append(
            pairs.select(array(*scope, "first", "second").alias("items"), "baskets")
        )
        if len(scope) + 2 >= max_size or not pair_bytes:
            return reduce(DataFrame.unionByName, itemsets_by_size)
        scope = [*scope, f"member_{len(scope)}"]
        rows = baskets.holding(pairs, pair_bytes).withColumnsRenamed(
            {"first": scope[-1], "second": "item"}
        )
