"""A hash tree over a dataset, with a proof for every row.

The rows of a partition value (such as a language), in the order of their ids, are the
leaves of a tree; the roots of these trees are the leaves of one tree over the dataset.
Two neighbouring nodes are hashed into their parent, and the last node of a level without a
neighbour alone.  Whoever holds the root can verify a row with the siblings along its path.

Only every ``STRIDE``-th level is stored.  A subtree of that height has at most
``2 ** STRIDE`` leaves, so one task rebuilds its missing levels from the stored nodes below
in a moment, hands every node its siblings and forgets the levels again.  Proofs grow from the
root down: a subtree adds its siblings to the path that its top node has got from above.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from connlens.session import fresh_work_dir, reliable_checkpoint

STRIDE = 10


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: ``-`` for NULL, otherwise the value's length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    field = lambda t: F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
    return F.sha2(F.concat(*map(field, texts)), 256)


def subtree(digests: list[str], size: int, stride: int = STRIDE) -> list[list[str]]:
    """The levels above neighbouring nodes of a level of ``size`` nodes, up to ``stride`` levels or the tree's root."""
    levels = [digests]
    while len(levels) <= stride and (len(levels[-1]) > 1 or size > 1 << stride):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, the place of a leaf within its tree from 0 on, and ``size``, the tree's leaves."""
    placed = reliable_checkpoint(
        leaves.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    runs = placed.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_part"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def store_levels(leaves: DataFrame, path: str, stride: int = STRIDE) -> list[str]:
    """Write the leaves and every ``stride``-th level above them to folders in ``path``; the last one holds the roots
    and is never that of the leaves.

    ``leaves`` has ``tree, position, size, digest``; its other columns are stored with the lowest level.
    """
    spark, folders = leaves.sparkSession, [f"{path}/level-0"]
    leaves.write.parquet(folders[0])
    schema = "tree string, position long, size long, digest string"

    def top(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("position")
        size, first = nodes["size"][0].as_py(), nodes["position"][0].as_py()
        root = subtree(nodes["digest"].to_pylist(), size, stride)[-1][0]
        return pa.table({"tree": nodes["tree"][:1], "position": [first >> stride], "size": [-(-size >> stride)], "digest": [root]})

    while not (nodes := spark.read.parquet(folders[-1])).where("size > 1").isEmpty() or len(folders) == 1:
        above = nodes.select("tree", "position", "size", "digest").groupBy("tree", F.shiftright("position", stride)).applyInArrow(top, schema)
        folders.append(f"{path}/level-{len(folders) * stride}")
        above.write.parquet(folders[-1])
    return folders


def extend_proofs(nodes: DataFrame, above: DataFrame, stride: int = STRIDE) -> DataFrame:
    """Give the nodes of a stored level their ``proof``: their siblings from the bottom up.

    ``above`` has ``tree, position, proof, subroot, root`` for the next stored level; the nodes also take over
    the last two.  A proof has one entry per level: the sibling's digest after ``L`` or ``R`` for its side, or an
    empty text for a node without a sibling.
    """
    schema = StructType([*nodes.schema.fields]).add("proof", ArrayType(StringType())).add("subroot", "string").add("root", "string")

    def sibling(level: list[str], place: int) -> str:
        other = place ^ 1
        return ("L" if other < place else "R") + level[other] if other < len(level) else ""

    def siblings(below: pa.Table, top: pa.Table) -> pa.Table:
        below = below.sort_by("position")
        path = top["proof"][0].as_py()
        *levels, _ = subtree(below["digest"].to_pylist(), below["size"][0].as_py(), stride)
        proofs = [[sibling(level, i >> h) for h, level in enumerate(levels)] + path for i in range(below.num_rows)]
        below = below.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        for name in ("subroot", "root"):
            below = below.append_column(name, pa.repeat(top[name][0], below.num_rows))
        return below

    blocks = nodes.groupBy("tree", F.shiftright("position", stride))
    tops = above.select("tree", "position", "proof", "subroot", "root").groupBy("tree", "position")
    return blocks.cogroup(tops).applyInArrow(siblings, schema)


def _proofs(folders: list[str], roots: DataFrame, stride: int) -> DataFrame:
    """The lowest level with proofs, from those of the ``roots`` down."""
    found = roots
    for folder in reversed(folders[:-1]):
        found = extend_proofs(roots.sparkSession.read.parquet(folder), found, stride)
    return found


def root_of(digest: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    other = lambda step: F.substring(step, 2, 64)
    step = lambda node, s: F.sha2(F.when(s.startswith("L"), F.concat(other(s), node)).otherwise(F.concat(node, other(s))), 256)
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, step)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all siblings of a proof, from the bottom up."""
    return F.sha2(F.translate(F.concat_ws("", proof), "LR", ""), 256)


def dataset_proofs(
    rows: DataFrame, digest: str = "leaf", partition: str = "lang", order: str = "doc_id", path: str | None = None, stride: int = STRIDE
) -> DataFrame:
    """Build the manifest of a dataset and return every row with ``subroot, root, proof``.

    ``rows`` holds leaf digests; its other columns are kept, but for those that have the names of the three new
    ones.  NULL is a partition value of its own and comes first; so does a NULL id.  Rows that share an id are
    ordered by their digests.  The stored levels stay in ``path``, a new folder of the shared work folder if it is
    not given.  An empty table has no root and gives no rows.
    """
    path = path or fresh_work_dir(rows.sparkSession, "manifest")
    # Sorts like the partition value, with NULL first, and is never NULL itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), F.col(order).alias("place"), F.struct(*kept).alias("row"))
    folders = store_levels(_numbered(leaves, ["place", "digest"]), f"{path}/rows", stride)
    subroots = rows.sparkSession.read.parquet(folders[-1]).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    upper = store_levels(_numbered(subroots, ["of"]), f"{path}/partitions", stride)
    root = rows.sparkSession.read.parquet(upper[-1]).withColumns(
        {"proof": F.array().cast("array<string>"), "subroot": F.col("digest"), "root": F.col("digest")}
    )
    tops = _proofs(upper, root, stride).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root"
    )
    return _proofs(folders, reliable_checkpoint(tops), stride).select("row.*", "subroot", "root", "proof")
