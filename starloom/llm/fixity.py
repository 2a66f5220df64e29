"""Audit replicas of a WARC archive using Merkle trees.

Each replica is scanned once, in place, to build a persisted tree. From the leaves up, its levels are records, narrow
offset ranges, wide offset ranges, files, 256 hash buckets (the ``shelf`` column) and the root. An audit compares the
roots and descends only into mismatched branches, so identical replicas take one comparison and the cost for corrupted
ones is roughly proportional to the corruption.

Ranges are defined by byte offset rather than record count, so a missing record affects only its own branch.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct

from starloom.llm.warc import scan_warc
from starloom.operators.joins import balanced_join, semi_join
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, new_scratch_path

_NODE_KEY = "shelf", "file", "offset"
_NODE_SCHEMA = "shelf long, file string, offset long, digest binary"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, length long, record_id string, readable boolean"
# SQL expressions for a node's parent key at each level, from the leaves up.
_PARENT_KEYS_BY_LEVEL = (
    ("shelf", "file", f"offset - offset % {1 << 16}"),
    ("shelf", "file", f"offset - offset % {1 << 24}"),
    ("shelf", "file", "0L"),
    ("shelf", "''", "0L"),
    ("0L", "''", "0L"),
)


def _parent_key_exprs(level: int) -> list[str]:
    return [
        f"{expr} as {name}"
        for expr, name in zip(_PARENT_KEYS_BY_LEVEL[level], _NODE_KEY)
    ]


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored in ``folder`` as one Parquet table per level. Level 0 holds the archive's extents."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, spark: SparkSession, archive_dir: str, tree_dir: str | None = None
    ) -> "MerkleTree":
        """Build an archive's tree in a new directory (a scratch path by default). The root is written last."""
        tree = cls(spark, tree_dir or new_scratch_path(spark, "tree"))
        tree._store(
            0,
            scan_warc(spark, archive_dir).withColumn(
                "shelf", F.expr("pmod(xxhash64(file), 256)")
            ),
        )
        for level in range(len(_PARENT_KEYS_BY_LEVEL)):
            children = tree.nodes(level).selectExpr(
                *_parent_key_exprs(level), "struct(file, offset, digest) as child"
            )
            serialized_children = "transform(sort_array(collect_list(child)), c -> concat_ws(' ', c.file, c.offset, hex(c.digest)))"
            digest = F.expr(
                f"unhex(sha2(concat_ws('\\n', '{level}', {serialized_children}), 256)) as digest"
            )
            tree._store(level + 1, children.groupBy(*_NODE_KEY).agg(digest))
        return tree

    def _store(self, level: int, nodes: DataFrame) -> None:
        nodes.write.parquet(f"{self.folder}/level-{level}")

    def nodes(self, level: int) -> DataFrame:
        schema = _NODE_SCHEMA if level else _LEAF_SCHEMA
        return self.spark.read.schema(schema).parquet(f"{self.folder}/level-{level}")

    def root(self) -> str | None:
        """Return the root digest as a hex string, or None if the archive is empty."""
        root_node = self.nodes(len(_PARENT_KEYS_BY_LEVEL)).first()
        return root_node.digest.hex() if root_node else None


def find_suspect_extents(trees: list[MerkleTree]) -> DataFrame:
    """Return the extents in the narrowest ranges where the trees differ, with the tree index as ``replica``."""

    def read_nodes(level: int, parents: DataFrame | None) -> DataFrame:
        nodes = reduce(
            DataFrame.union,
            (
                tree.nodes(level).withColumn("replica", lit(i))
                for i, tree in enumerate(trees)
            ),
        )
        if parents is None:
            return nodes
        if "shelf" in _PARENT_KEYS_BY_LEVEL[level]:
            # This filter is pushed down to the scan, which skips the files of buckets with no mismatches.
            bucket_ids = [
                row.shelf for row in parents.select("shelf").distinct().collect()
            ]
            nodes = nodes.filter(col("shelf").isin(bucket_ids))
        children = nodes.selectExpr(*_parent_key_exprs(level), "struct(*) as child")
        return semi_join(children, parents, _NODE_KEY, unique=True).select("child.*")

    mismatched_nodes = None
    for level in range(len(_PARENT_KEYS_BY_LEVEL), 0, -1):
        is_mismatch = F.expr(
            f"count(*) < {len(trees)} or min(digest) != max(digest) as differs"
        )
        mismatched_nodes = materialize(
            read_nodes(level, mismatched_nodes)
            .groupBy(*_NODE_KEY)
            .agg(is_mismatch)
            .filter("differs")
        )
    return materialize(read_nodes(0, mismatched_nodes))


def audit_replicas(trees: Mapping[str, MerkleTree]) -> DataFrame:
    """Report corruption in the named replicas: ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``finding``.

    The reference record at an offset is the most common readable one, with ties going to the replica listed first.
    A different record is ``altered``, and bytes that do not parse as a record are ``unreadable``. If a replica has
    nothing at that offset, the record is ``moved`` when it appears elsewhere in the file (e.g. after an insertion) and
    ``missing`` otherwise. A record is ``unexpected`` if most replicas have none at its offset. The result is empty if
    the replicas are identical or all empty.
    """
    extents = find_suspect_extents(list(trees.values()))
    votes_sql = "size(filter(held, other -> other.digest = own.digest))"
    ranking_sql = f"transform(filter(held, own -> own.readable), own -> struct({votes_sql}, -own.replica, own as leaf))"
    comparisons = (
        extents.groupBy("file", "offset")
        .agg(
            collect_list(
                struct("replica", "length", "record_id", "readable", "digest")
            ).alias("held")
        )
        .selectExpr(
            "*",
            f"array_max({ranking_sql}).leaf as sound",
            f"explode(sequence(0, {len(trees) - 1})) as replica",
        )
        .selectExpr(
            "*",
            "get(filter(held, leaf -> leaf.replica = replica), 0) as own",
            "sound.digest",
        )
    )
    digests_by_file = extents.selectExpr(
        "replica", "file", "digest", "true as elsewhere"
    ).distinct()
    finding_sql = f"""case
        when not own.readable then 'unreadable'
        when 2 * size(held) < {len(trees)} then if(own is null, null, 'unexpected')
        when own.digest != sound.digest then 'altered'
        when own is null and sound is not null then if(elsewhere, 'moved', 'missing') end"""
    return (
        balanced_join(
            comparisons, digests_by_file, ("replica", "file", "digest"), "left"
        )
        .select(
            lit(list(trees))[col("replica")].alias("replica"),
            "file",
            "offset",
            coalesce("own.length", "sound.length").alias("length"),
            coalesce("sound.record_id", "own.record_id").alias("record_id"),
            F.expr(finding_sql).alias("finding"),
        )
        .filter("finding is not null")
    )


def audit_archives(spark: SparkSession, folders: tuple[str, ...]) -> DataFrame:
    """Build Merkle trees for folders that should contain identical WARC files and report any corruption."""
    trees = run_in_parallel(
        spark, [partial(MerkleTree.build, spark, folder) for folder in folders]
    )
    return audit_replicas(dict(zip(folders, trees)))
