"""Integrity audits of WARC archive replicas using Merkle trees.

From the leaves up, the tree levels are records, increasingly wide byte ranges within a file, files, hash buckets of
files, and the archive root. Nodes are identified by position only, so corruption never shifts neighbouring nodes.
Each node's digest covers the names and digests of its children, in order.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.corpus import store
from orderloom.llm.warc import iter_files, read_files, scan_records

_ROOT, _SHELF, _FILE, _RECORD = 0, 1, 2, 6
# Byte range size for each level between records and files.
_RANGE_BYTES = {5: 2**16, 4: 2**21, 3: 2**26}
_NUM_FILE_BUCKETS = 4096
_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.string(),
        "record": pa.struct(
            {
                "file": pa.string(),
                "offset": pa.int64(),
                "length": pa.int64(),
                "uri": pa.string(),
                "is_readable": pa.bool_(),
            }
        ),
    }
)


def _build_file_subtree(file: str, data: bytes) -> Iterator[dict]:
    """Yield the subtree nodes of one file. Records are hashed as stored and assigned to ranges by start offset."""

    def node_name(level: int, offset: int) -> str | None:
        if level <= _FILE:
            return file if level == _FILE else None
        return f"{file}/{offset - offset % _RANGE_BYTES.get(level, 1)}"

    def make_node(level: int, offset: int, digest: str) -> dict:
        return {
            "level": level,
            "node": node_name(level, offset),
            "parent": node_name(level - 1, offset),
            "digest": digest,
        }

    children = []
    for offset, length, headers, _ in scan_records(data):
        children.append(
            (offset, hashlib.sha256(data[offset : offset + length]).hexdigest())
        )
        record = (
            file,
            offset,
            length,
            (headers or {}).get("warc-target-uri"),
            headers is not None,
        )
        yield make_node(_RECORD, *children[-1]) | {"record": record}
    for level in range(_RECORD - 1, _SHELF, -1):
        groups = [
            list(siblings)
            for _, siblings in itertools.groupby(
                children, lambda child: node_name(level, child[0])
            )
        ]
        listings = [
            "".join(f"{offset} {digest}\n" for offset, digest in siblings)
            for siblings in groups
        ]
        digests = [hashlib.sha256(listing.encode()).hexdigest() for listing in listings]
        children = [
            (siblings[0][0], digest)
            for siblings, digest in zip(groups, digests, strict=True)
        ]
        yield from (make_node(level, *entry) for entry in children)


def _build_parent_nodes(
    children: DataFrame, level: int, grandparent: Column
) -> DataFrame:
    listing = array_join(
        sort_array(collect_list(concat_ws(" ", "node", "digest"))), "\n"
    )
    parents = children.groupBy(col("parent").alias("name")).agg(
        sha2(listing, 256).alias("digest")
    )
    return parents.select(lit(level), "name", grandparent, "digest").toDF(
        "level", "node", "parent", "digest"
    )


def build_merkle_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Merkle tree of the WARC files in ``folder``.

    Each row has a ``level`` (0 at the root), ``node``, ``parent`` and ``digest``. Every byte is read once, and no
    content is shuffled. The tree is a plain table of about 150 bytes per record, which can be saved to audit the same
    replica again later. Empty files are treated as absent, and an archive with no files has no nodes.
    """

    def hash_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, data in iter_files(batches):
            yield pa.RecordBatch.from_pylist(
                list(_build_file_subtree(file, data)), _NODE_SCHEMA
            )

    file_bucket = pmod(xxhash64("node"), lit(_NUM_FILE_BUCKETS)).cast("string")
    subtrees = read_files(spark, folder).mapInArrow(
        hash_files, from_arrow_schema(_NODE_SCHEMA)
    )
    subtrees = store(
        subtrees.withColumn("parent", coalesce("parent", file_bucket)), "file-trees"
    )
    buckets = _build_parent_nodes(
        subtrees.where(col("level") == _FILE), _SHELF, lit("archive")
    )
    top_levels = store(
        buckets.union(_build_parent_nodes(buckets, _ROOT, lit(None).cast("string"))),
        "tree-top",
    )
    return subtrees.unionByName(top_levels, allowMissingColumns=True)


def get_root_digest(tree: DataFrame) -> str | None:
    """Return the archive's root digest, or None if the archive is empty."""
    root = tree.where(col("level") == _ROOT).first()
    return root.digest if root else None


def audit_replica(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare the Merkle trees of a trusted archive and a replica, and return the mismatched records.

    If the roots match, the audit stops early and returns no rows. Otherwise each level compares only the children of
    mismatched nodes. Each row has the record's ``file``, ``offset``, ``length`` and ``uri``, both digests, and a
    ``finding``:

    - ``altered``: the replica has a different record at this offset.
    - ``unreadable``: the replica's bytes at this offset are not a valid record.
    - ``missing``: nothing starts at this offset in the replica.
    - ``unexpected``: nothing starts at this offset in the trusted archive.
    """
    nodes = trusted.withColumn("is_trusted", lit(True)).unionByName(
        replica.withColumn("is_trusted", lit(False))
    )
    sides = [
        F.max(when(side, struct("digest", "record")))
        for side in (col("is_trusted"), ~col("is_trusted"))
    ]

    def find_mismatches(level: int, parents: DataFrame | None) -> DataFrame:
        candidates = nodes.where(col("level") == level)
        if parents is not None:
            candidates = candidates.join(
                parents.select(col("node").alias("parent")), "parent", "left_semi"
            )
        pairs = candidates.groupBy("node").agg(
            sides[0].alias("expected"), sides[1].alias("found")
        )
        # Materialize the mismatches so Spark knows they are small and can filter the next level without shuffling it.
        return store(
            pairs.where(~col("expected.digest").eqNullSafe(col("found.digest"))),
            "mismatches",
        )

    mismatches = None
    for level in range(_ROOT, _RECORD + 1):
        mismatches = find_mismatches(level, mismatches)
        if level == _ROOT and mismatches.isEmpty():
            break
    finding = (
        when(isnull("found"), "missing")
        .when(isnull("expected"), "unexpected")
        .when(col("found.record.is_readable"), "altered")
        .otherwise("unreadable")
    )
    record = coalesce("expected.record", "found.record")
    return mismatches.select(
        *[record[name].alias(name) for name in ("file", "offset", "length", "uri")],
        finding.alias("finding"),
        col("expected.digest").alias("expected_sha256"),
        col("found.digest").alias("found_sha256"),
    )
