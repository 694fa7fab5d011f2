"""Near-duplicate grouping using an exact Jaccard similarity join on word shingles, with T-occurrence searches.

Similar documents share at least one of their shortest posting lists (prefix filtering). Each such list is assigned to
a *cell*, identified by the smallest key among the list's indexing documents. Documents are compared within each cell.

A cell that is too large for one task is partitioned into tiles. The first pass replicates a few pivot documents to
every tile, which is enough to connect a large cluster of near duplicates. A second pass compares documents outside the
cell's largest component against all tiles, so no connection is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.corpus import Corpus, store
from orderloom.llm.divide_skip import InvertedIndex
from orderloom.llm.shingle_lists import build_posting_list_profiles
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import lookup, disable_broadcast

_NUM_PIVOTS = 8
# Fixed per-document load on a tile, in addition to the document's posting list entries.
_DOCUMENT_LOAD = 100


def _search_tile(percent: int, tile: pa.Table) -> pa.Table:
    keys, sizes, side_masks, match_masks = (
        tile[name].to_numpy() for name in ("key", "size", "sides", "seeks")
    )
    list_ids, weights = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("lists", "weights")
    )
    index = InvertedIndex(
        sizes, pc.list_value_length(tile["lists"]).to_numpy(), list_ids, weights
    )
    edges = np.array(
        list(index.spanning_links(percent, side_masks, match_masks)), np.int64
    ).reshape(-1, 2)
    return pa.table({"src": keys[edges[:, 0]], "dst": keys[edges[:, 1]]})


def _find_similarity_edges(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges connecting the similar documents within each ``cell`` and ``tile``."""
    tiles = lookup(
        disable_broadcast(assignments),
        sets.select("key", "size", "lists", "weights"),
        "key",
    )
    search = partial(_search_tile, percent)
    return tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: search(tile.sort_by("key")), "src long, dst long"
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _key_bucket(n_buckets: Column) -> Column:
    return pmod(xxhash64("key"), n_buckets)


def _with_canonical_keys(profiles: DataFrame) -> DataFrame:
    """Filter to profiles that can have a match and add ``original``, the smallest key with an identical shingle set."""
    sets = profiles.where(col("n_probing") > 0)
    has_unique_shingles = (
        aggregate("weights", col("size"), lambda acc, weight: acc - weight) > 0
    )
    set_digest = sha2(
        to_json(struct("lists", when(has_unique_shingles, col("key")))), 256
    )
    sets = sets.withColumn("identity", set_digest)
    return lookup(
        sets, sets.groupBy("identity").agg(F.min("key").alias("original")), "identity"
    ).drop("identity")


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Return one row per ``cell`` and document, with the document's ``key``, ``load`` and ``indexing`` flag."""
    load = (size("lists") + _DOCUMENT_LOAD).alias("load")
    probe_prefix = posexplode(F.slice("lists", 1, "n_probing")).alias("rank", "list")
    postings = sets.select("key", load, "n_indexing", probe_prefix)
    postings = postings.select(
        "list", "key", "load", (col("rank") < col("n_indexing")).alias("indexing")
    )
    min_indexing_key = F.min(when(col("indexing"), col("key")))
    list_cells = postings.groupBy("list").agg(
        min_indexing_key.alias("cell"), F.count("*").alias("n")
    )
    list_cells = list_cells.where(col("cell").isNotNull() & (col("n") > 1))
    members = lookup(disable_broadcast(postings), list_cells, "list", "inner")
    return members.groupBy("cell", "key", "load").agg(
        F.max("indexing").alias("indexing")
    )


def _assign_first_pass_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Assign each document to one tile of its cell and replicate the pivots to all tiles.

    Two documents can match only if at least one of them is indexing.
    """
    n_tiles = coalesce("n_tiles", lit(1))
    is_pivot = (col("key") == col("cell")) | (
        pmod(xxhash64("cell", "key"), col("n_members")) < _NUM_PIVOTS
    )
    return lookup(members, large_cells, "cell").select(
        "cell",
        explode(
            when(is_pivot, _index_sequence(n_tiles)).otherwise(
                array(_key_bucket(n_tiles))
            )
        ).alias("tile"),
        "key",
        when(col("indexing"), 1).otherwise(2).alias("sides"),
        when(col("indexing"), 3).otherwise(1).alias("seeks"),
    )


def _select_probe_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Select probe documents that cover every edge still missing from a cell.

    Uses the documents outside the cell's largest component, or its indexing documents if there are fewer of those.
    """
    members = lookup(members, components.toDF("key", "group"), "key").withColumn(
        "group", coalesce("group", "key")
    )
    counts = members.groupBy("cell", "group").agg(
        F.count("*").alias("n"), count_if("indexing").alias("n_indexing")
    )
    few_outside = (F.sum("n") - F.max("n") <= F.sum("n_indexing")).alias("few_outside")
    cell_stats = counts.groupBy("cell").agg(
        F.max(struct("n", "group"))["group"].alias("main"), few_outside
    )
    is_probe = when(col("few_outside"), col("group") != col("main")).otherwise(
        col("indexing")
    )
    return (
        lookup(members, cell_stats, "cell")
        .where(is_probe)
        .select("cell", "key", "load", "n_tiles")
    )


def _assign_second_pass_tiles(
    members: DataFrame, probes: DataFrame, tile_load: int
) -> DataFrame:
    """Split each cell's probe documents into batches and pair every batch with every tile of the cell's members."""
    batch_counts = probes.groupBy("cell").agg(
        ceil(F.sum("load") / tile_load).alias("n_parties")
    )
    n_tiles = col("n_tiles")
    n_batches = col("n_parties")

    def assign_tiles(df: DataFrame, tiles: Column, side: int) -> DataFrame:
        masks = lit(side).alias("sides"), lit(3 - side).alias("seeks")
        return lookup(df, batch_counts, "cell", "inner").select(
            "cell", explode(tiles).alias("tile"), "key", *masks
        )

    member_tiles = transform(
        _index_sequence(n_batches), lambda batch: batch * n_tiles + _key_bucket(n_tiles)
    )
    probe_tiles = transform(
        _index_sequence(n_tiles), lambda tile: _key_bucket(n_batches) * n_tiles + tile
    )
    return assign_tiles(members, member_tiles, 1).union(
        assign_tiles(probes, probe_tiles, 2)
    )


def _find_components(profiles: DataFrame, percent: int, tile_load: int) -> DataFrame:
    """Map each key in the similarity graph (``node``) to the smallest key connected to it (``component``)."""
    sets = store(_with_canonical_keys(profiles), "sets")
    members = store(_assign_cells(sets.where(col("key") == col("original"))), "cells")
    n_tiles = ceil(F.sum("load") / tile_load)
    cell_stats = members.groupBy("cell").agg(
        n_tiles.alias("n_tiles"), F.count("*").alias("n_members")
    )
    large_cells = store(cell_stats.where(col("n_tiles") > 1), "large-cells")

    edges = _find_similarity_edges(
        _assign_first_pass_tiles(members, large_cells), sets, percent
    )
    components = connected_components(
        edges.union(sets.select("key", "original")).distinct()
    )
    if large_cells.isEmpty():
        return components
    members = lookup(members, large_cells, "cell", "inner")
    probes = store(_select_probe_documents(members, components), "visitors")
    if probes.isEmpty():
        return components
    edges = _find_similarity_edges(
        _assign_second_pass_tiles(members, probes, tile_load), sets, percent
    )
    return connected_components(edges.union(components).distinct())


def group_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_bytes: int = 6 * 2**20,
    tile_load: int = 200_000,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each document's connected component.

    A document's shingle set holds its distinct sequences of ``width`` words, ASCII-lowercased and compared by 64-bit
    hash. A shorter document has one shingle containing all its words. Two documents match if their Jaccard similarity
    is at least ``percent`` percent. ``shard_bytes`` and ``tile_load`` limit task size and do not affect the result.

    A null text or one with no words has an empty set and matches nothing. Rows are compared by text regardless of
    ``doc_id``, and a component containing only null IDs gets a null ID. Existing ``n_shingles`` and ``component_id``
    columns are replaced. Every input row is returned, and empty input gives empty output.
    """
    corpus = Corpus(documents)
    return corpus.attach(
        _compute_component_labels(corpus, width, percent, shard_bytes, tile_load).drop(
            "is_first"
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_bytes: int = 6 * 2**20,
    tile_load: int = 200_000,
) -> DataFrame:
    """Keep one document per ``group_near_duplicates`` component, with its columns unchanged.

    The document with the smallest ``doc_id`` (nulls last) is kept. Identical rows are deduplicated even if they have
    no words.
    """
    corpus = Corpus(documents)
    return corpus.fetch(
        _compute_component_labels(corpus, width, percent, shard_bytes, tile_load)
        .where("is_first")
        .select("key")
    )


def _compute_component_labels(
    corpus: Corpus, width: int, percent: int, shard_bytes: int, tile_load: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    profiles = build_posting_list_profiles(
        corpus.texts(distinct=True), width, percent, shard_bytes
    )
    docs = corpus.select("doc_id", distinct=True).join(
        profiles.select("key", "size"), "key"
    )
    docs = lookup(
        docs, _find_components(profiles, percent, tile_load).toDF("key", "group"), "key"
    )
    first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "key")).alias("first")
    representatives = docs.dropna(subset="group").groupBy("group").agg(first_doc)
    labels = lookup(
        docs.withColumn("group", coalesce("group", "key")), representatives, "group"
    ).select(
        "key",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        (coalesce("first.key", "key") == col("key")).alias("is_first"),
    )
    return store(labels, "labels")
