"""Merkle manifest of a dataset, with a proof for every document.

Documents are the leaves. Each source has a tree over its documents, and one
more tree joins the sources. Below, blocks of neighbouring leaves build their
part of the tree on their own. Above, blocks swap their roots round by round
with those that differ in one digit of their number, and every block hashes
the common ancestor itself. So each block ends up with its whole proof, and
nothing has to be handed down from the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.text import stored

#: Nodes that share a parent.
FANOUT = 16
#: Levels of the tree inside a block.
BLOCK_LEVELS = 2
PROOF_SCHEMA = (
    "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def leaf_digest(row: list[Column]) -> Column:
    """SHA-256 of the columns' values, each with its length before it, or ``-`` for null."""
    parts = [F.concat(F.octet_length(value).cast("string"), F.lit(":"), value) for value in (column.cast("string") for column in row)]
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in parts)), 256)


def positions(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` with ``position``, the place of each in its ``tree``, and
    ``n``, the tree's leaves. Rows are sorted in ranges that cut through large
    trees, and only counts are added up over the ranges."""
    row = F.monotonically_increasing_id().alias("row")
    ranges = leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select("*", row, F.spark_partition_id().alias("range"))
    ranges = stored(ranges, "ordered-leaves")
    within = Window.partitionBy(tree)
    counts = ranges.groupBy(tree, "range").agg(F.min("row").alias("first"), F.count("*").alias("n_rows")).select(
        F.col(tree).alias("of"), F.col("range").alias("of_range"), "first", F.sum("n_rows").over(within).alias("n"),
        F.coalesce(F.sum("n_rows").over(within.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    joined = ranges.join(counts, F.col(tree).eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
    return joined.select(*leaves.columns, (F.col("before") + F.col("row") - F.col("first")).alias("position"), "n")


def exchange(nodes: DataFrame, tree: str) -> DataFrame:
    """Lift every node to the root of its ``tree``.

    ``nodes`` have ``number``, counted from 0 in each tree, ``width``, the
    tree's nodes, and ``digest``. The result has the root as ``digest``, and
    ``proof``: per level what is hashed before and after the node's ancestor.

    In a round, nodes meet those that have the same place below their own
    ancestor. The last ancestor of a tree may have fewer nodes than places, so
    its nodes take several places each.
    """
    widest = nodes.agg(F.max("width")).first()[0] or 0
    lifted = nodes.withColumn("proof", F.array().cast("array<struct<before: string, after: string>>"))
    keep = [column for column in lifted.columns if column not in (tree, "width", "digest", "proof")]
    span = 1
    while span < widest:
        ancestor = F.floor(F.col("number") / span)
        home = F.col("number") % span
        size = F.least(F.lit(span), F.col("width") - ancestor * span)
        places = F.when(F.col("width") > span, F.sequence(home, F.lit(span - 1).cast("long"), size)).otherwise(F.array(home))
        sent = lifted.select(
            tree, "width", F.floor(F.col("number") / (span * FANOUT)).alias("parent"), F.explode(places).alias("place"),
            F.struct((ancestor % FANOUT).alias("child"), "digest", home.alias("home"), "proof", *keep).alias("node"),
        )
        met = sent.groupBy(tree, "width", "parent", "place").agg(F.array_sort(F.collect_list("node")).alias("run"))

        def joined(run: Column) -> Column:
            return F.array_join(F.transform(run, lambda node: node["digest"]), "")

        received = met.select("*", F.explode(F.filter("run", lambda node: node["home"] == F.col("place"))).alias("node"))
        level = F.struct(
            joined(F.filter("run", lambda node: node["child"] < F.col("node.child"))).alias("before"),
            joined(F.filter("run", lambda node: node["child"] > F.col("node.child"))).alias("after"),
        )
        grows = F.col("width") > span
        lifted = received.select(
            tree, "width", *(f"node.{column}" for column in keep),
            F.when(grows, F.sha2(joined(F.col("run")), 256)).otherwise(F.col("node.digest")).alias("digest"),
            F.when(grows, F.concat("node.proof", F.array(level))).otherwise(F.col("node.proof")).alias("proof"),
        )
        span *= FANOUT
    return lifted


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def local_levels(leaves: list[str], n: int, levels: int = BLOCK_LEVELS) -> list[list[str]]:
    """The nodes of a block, level by level from its leaves to its root, in a tree of ``n`` leaves."""
    found = [leaves]
    while len(found) <= levels and n > 1:
        below = found[-1]
        found.append([sha256("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        n = -(-n // FANOUT)
    return found


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Prove every leaf and check each proof against ``given``.

    ``leaves`` have ``doc_id``, ``source``, ``leaf``, the digest on record, and
    ``given``, that of the document as it is now. Returns per leaf the roots,
    the digest of its proof, the root that ``given`` leads to, and whether it is
    the true one. A null source has a tree of its own, and repeated rows are
    leaves of their own.
    """
    block_leaves = FANOUT**BLOCK_LEVELS
    placed = positions(leaves, "source", ["doc_id", "leaf"])
    blocks = placed.groupBy("source", "n", F.floor(F.col("position") / block_leaves).alias("number")).agg(
        F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf", "given"))).alias("members")
    )
    blocks = stored(blocks, "blocks")

    def block_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            roots = [local_levels(list(digests), n)[-1][0] for digests, n in zip(batch["digests"], batch["n"], strict=True)]
            yield batch[["source", "number", "width"]].assign(digest=roots)

    width = F.ceil(F.col("n") / block_leaves).alias("width")
    digests = blocks.select("source", "number", width, "n", F.col("members.leaf").alias("digests"))
    roots = digests.mapInPandas(block_roots, "source string, number long, width long, digest string")
    proofs = stored(exchange(stored(roots, "block-roots"), "source"), "block-proofs")

    subroots = proofs.where("number = 0").select("source", F.col("digest").alias("subroot")).withColumn("all", F.lit(0))
    sources = positions(subroots, "all", ["source"]).select(
        "all", "source", "subroot", F.col("position").alias("number"), F.col("n").alias("width"), F.col("subroot").alias("digest")
    )
    tops = exchange(sources, "all").select(F.col("source").alias("of"), "subroot", F.col("digest").alias("root"), F.col("proof").alias("top"))
    above = proofs.join(tops, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("number").alias("of_number"), "subroot", "root", F.concat("proof", "top").alias("above")
    )
    proven = blocks.join(above, F.col("source").eqNullSafe(F.col("of")) & (F.col("number") == F.col("of_number")))
    columns = ("n", "subroot", "root", F.col("above.before").alias("before"), F.col("above.after").alias("after"))
    members = [F.col(f"members.{name}").alias(name) for name in ("doc_id", "leaf", "given")]
    return proven.select(*columns, *members).mapInPandas(check_proofs, PROOF_SCHEMA)


def check_proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For blocks with all that is hashed ``before`` and ``after`` them, level by level: one row per leaf."""
    for batch in batches:
        for n, subroot, root, before, after, doc_ids, leaves, given in batch.itertuples(index=False):
            levels = local_levels(list(leaves), n)
            above = list(zip(before, after, strict=True))
            upper_siblings = "".join(x + y for x, y in above)

            @lru_cache(maxsize=2)  # most leaves lead to the block's true root
            def fold_above(digest: str, above: tuple = tuple(above)) -> str:
                for x, y in above:
                    digest = sha256(x + digest + y)
                return digest

            rows = []
            for i, (doc_id, leaf, digest) in enumerate(zip(doc_ids, leaves, given, strict=True)):
                siblings, at = [], i
                for level in levels[:-1]:
                    run = at // FANOUT * FANOUT
                    x, y = "".join(level[run:at]), "".join(level[at + 1 : run + FANOUT])
                    siblings += [x, y]
                    digest = sha256(x + digest + y)
                    at //= FANOUT
                folded = fold_above(digest)
                rows.append((doc_id, leaf, subroot, root, sha256("".join(siblings) + upper_siblings), folded, folded == root))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in PROOF_SCHEMA.split(", ")])


def check_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` (``doc_id, source, lang, n_chars, text``)
    and check ``current_text``, the texts as they are now, against it. Other
    columns are ignored."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    given = F.when(F.col("current_text").eqNullSafe(F.col("text")), F.col("leaf")).otherwise(leaf_digest([*fields, F.col("current_text")]))
    leaves = docs.select(*fields, "text", "current_text", leaf_digest([*fields, F.col("text")]).alias("leaf"))
    return build_manifest(stored(leaves.select("doc_id", "source", "leaf", given.alias("given")), "leaves"))
