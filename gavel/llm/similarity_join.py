"""Group documents whose shingle sets are nearly the same, exactly.

Two sets that differ in few elements agree fully in some block if each is cut
into more blocks than they have differences, by position in hash order. So an
index of lists keyed by block finds every pair, and all blocks that differ are
skipped without a look at their elements. In each list one set, the leader, is
compared with the others. What is then known of the leader's links answers for
its members: those that it links are in one group already, and only pairs from
different groups are still compared, if a bound on their difference allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.text import stored
from gavel.llm.windows import mix, stretch_hashes, word_values
from gavel.operators.graph import connected_components

#: Sets up to this much larger share a number of blocks.
CLASS_RATIO = 1.25


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct shingles as sorted hashes. A to Z count as lower case; a
    text with fewer words than ``size`` has one shingle."""
    words = word_values(text.encode().lower())
    size = min(size, len(words))
    starts = np.arange(len(words) - size + 1 if size else 0)
    return np.unique(stretch_hashes(words, starts, starts + size))


def _class_of(n: float) -> int:
    return int(np.log(max(n, 1)) / np.log(CLASS_RATIO))


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of a set: a hash for each block with elements.

    The number of blocks follows from the larger set of a pair, so a set has
    keys for its own size class and for those of larger partners. Two empty
    blocks agree as well, so there are spare blocks: unless both sets have more
    empty blocks than those, they agree in a filled one. A set that has more is
    also listed under its first elements in hash order, as many as it takes for
    two similar sets to share one. So no key stands for an absence, which
    unrelated sets have in common.
    """
    n, keys, sparse = len(shingles), [], False
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    for size_class in range(_class_of(n), _class_of(n * 100 / percent + 1e-9) + 1):
        largest = int(CLASS_RATIO ** (size_class + 1)) + 1
        differences = 2 * largest * (100 - percent) // (100 + percent)
        spare = 1 + differences // 8 if differences else 0
        blocks = differences + 1 + spare
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        content = sums[edges[filled + 1]] - sums[edges[filled]]
        names = filled.astype(np.uint64) + np.uint64(size_class << 40)
        keys.append(mix(content ^ mix(names + np.uint64(1))))
        sparse |= blocks - len(filled) > spare
    if sparse:
        common = -(-n * percent // 100)
        keys.append(mix(~shingles[: n - common + 1]))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that each element flips once, two to four per element. Two sets
    differ in at least as many elements as their sketches in bits."""
    size = max(64, 2 << int(len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def may_link(n: int, a: bytes, m: int, b: bytes, percent: int) -> bool:
    """Whether the sizes and sketches of two sets leave it open that they are similar."""
    if len(a) > len(b):
        a, b = b, a
    bits = int.from_bytes(a)
    for at in range(0, len(b), len(a)):
        bits ^= int.from_bytes(b[at : at + len(a)])
    return (100 + percent) * max(bits.bit_count(), abs(n - m)) <= (100 - percent) * (n + m)


def possible_links(
    sizes: np.ndarray, sketches: list[bytes], labels: np.ndarray, percent: int, nearest: bool
) -> Iterator[tuple[int, int, int]]:
    """Pairs of places with different labels whose sizes and sketches leave it
    open that the sets are similar, and by how much they differ at least. With
    ``nearest`` each place has one pair at most. Longer sketches are folded to
    the shortest."""
    shortest = min(map(len, sketches))
    folded = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, shortest // 8)) for x in sketches]
    bits = np.stack(folded)
    for i in range(len(sizes)):
        start = 0 if nearest else i + 1
        differ = np.bitwise_count(bits[start:] ^ bits[i]).sum(axis=1, dtype=np.int64)
        differ = np.maximum(differ, np.abs(sizes[start:] - sizes[i]))
        possible = (100 + percent) * differ <= (100 - percent) * (sizes[start:] + sizes[i])
        found = np.flatnonzero(possible & (labels[start:] != labels[i]))
        if nearest and found.size:
            found = found[[differ[found].argmin()]]
        yield from ((i, start + int(j), int(differ[j])) for j in found)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set's size, identity and sketch."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                shingles = shingle_set(text or "", size)
                rows.append((doc_id, len(shingles), _identity(shingles), parity_sketch(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, n long, set_id long, sketch binary")


def _identity(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _index_lists(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key, set_id, leader`` of all index lists with at least two sets."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                if len(shingles) and (set_id := _identity(shingles)) not in seen:
                    seen[set_id] = block_keys(shingles, percent).view(np.int64)
            if seen:
                ids = np.repeat(np.fromiter(seen, np.int64), [len(k) for k in seen.values()])
                yield pd.DataFrame({"key": np.concatenate(list(seen.values())), "set_id": ids})

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, leader, held = None, None, None
        for batch in batches:
            k, s = batch["key"].to_numpy(), batch["set_id"].to_numpy()
            new = np.concatenate([[k[0] != key], k[1:] != k[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            leaders = np.where(first >= 0, s[first], leader if leader is not None else 0)
            other = np.concatenate([[s[0] != (held if not new[0] else s[0] + 1)], s[1:] != s[:-1]]) | new
            keep = other & (s != leaders)
            yield pd.DataFrame({"key": k[keep], "set_id": s[keep], "leader": leaders[keep]})
            key, leader, held = k[-1], leaders[-1], s[-1]

    rows = docs.where("text is not null").select("text").mapInPandas(keys, "key long, set_id long")
    ordered = rows.repartition("key").sortWithinPartitions("key", "set_id")
    return ordered.mapInPandas(lists, "key long, set_id long, leader long")


def _possible(pairs: DataFrame, examples: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``src, dst``) that their sketches don't rule out."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [may_link(*row, percent) for row in batch[["n", "sketch", "m", "other"]].itertuples(index=False)]
            yield batch.loc[kept, ["src", "dst"]]

    one = examples.select(F.col("set_id").alias("src"), "n", "sketch")
    other = examples.select(F.col("set_id").alias("dst"), F.col("n").alias("m"), F.col("sketch").alias("other"))
    return pairs.join(one, "src").join(other, "dst").mapInPandas(compare, "src long, dst long")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``src, dst``) whose sets are similar, compared in full."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, kept = {}, []
            for src, dst, a, b in batch.itertuples(index=False):
                if src not in known:
                    known = {src: shingle_set(a, size)}
                x, y = known[src], shingle_set(b, size)
                both = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    kept.append((src, dst))
            yield pd.DataFrame(kept, columns=["src", "dst"], dtype="int64")

    one, other = (texts.select(F.col("set_id").alias(side), F.col("text").alias(f"{side}_text")) for side in ("src", "dst"))
    joined = pairs.join(other, "dst").join(one, "src").select("src", "dst", "src_text", "dst_text")
    return joined.mapInPandas(compare, "src long, dst long")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest id that
    links lead to. A null or empty text is alone. Rows that share a ``doc_id``
    are documents of their own.
    """
    sets = stored(_describe(docs, size), "shingle-sets")
    lists = stored(_index_lists(docs, size, percent), "index-lists")
    members = lists.select("set_id").union(lists.select("leader")).distinct()
    firsts = sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(members, "set_id")
    examples = stored(firsts.join(sets.select("doc_id", "set_id", "n", "sketch"), ["doc_id", "set_id"]).dropDuplicates(["set_id"]), "examples")
    texts = stored(docs.select("doc_id", "text").join(examples.select("doc_id", "set_id"), "doc_id").dropDuplicates(["set_id"]), "texts")

    pairs = lists.select(F.col("leader").alias("src"), F.col("set_id").alias("dst")).distinct()
    possible = stored(_possible(pairs, examples, percent), "leader-pairs")
    links = stored(_linked(possible, texts, size, percent), "leader-links")
    groups = stored(connected_components(links), "groups")
    # Most groups that belong together are joined by each set's nearest from
    # another group. Then few pairs are left for the pass over all open ones.
    for nearest in (True, False):
        open_pairs = stored(_open_pairs(lists, examples, groups, percent, nearest), "open-pairs")
        groups = _merged(groups, stored(_linked(open_pairs, texts, size, percent), "member-links"))

    labelled = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("label", "set_id")).alias("label")
    )
    firsts = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(firsts, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, label``) after joining those that ``links`` connect."""
    if links.isEmpty():
        return groups
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    alone = ends.join(groups, "node", "left_anti").select("node", F.col("node").alias("label"))
    known = stored(groups.union(alone), "groups")
    a, b = (known.select(F.col("node").alias(x), F.col("label").alias(f"{x}_label")) for x in ("src", "dst"))
    between = links.join(a, "src").join(b, "dst").where("src_label <> dst_label")
    edges = stored(between.select(F.least("src_label", "dst_label").alias("src"), F.greatest("src_label", "dst_label").alias("dst")).distinct(), "group-links")
    joined = connected_components(edges).select(F.col("node").alias("label"), F.col("label").alias("new"))
    return stored(known.join(joined, "label", "left").select("node", F.coalesce("new", "label").alias("label")), "groups")


def _open_pairs(lists: DataFrame, examples: DataFrame, groups: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs in one list that the leaders' links leave open: from different
    groups, and not too different by their sketches. With ``nearest`` only the
    least different one of each set."""
    labels = groups.select(F.col("node").alias("set_id"), "label")
    entries = lists.select("key", "set_id").union(lists.select("key", "leader")).distinct()
    known = entries.join(labels, "set_id", "left").select("key", "set_id", F.coalesce("label", "set_id").alias("label"))
    # A leader has been compared with all others: a list needs two more sets.
    mixed = known.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.count("*").alias("n")).where("a <> b and n > 2")
    sketches = examples.select("set_id", "n", "sketch")
    rows = known.join(mixed.select("key"), "key").join(sketches, "set_id").select("key", "set_id", "label", "n", "sketch")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = (row for batch in batches for row in batch.itertuples(index=False))
        found: set[tuple[int, int, int]] = set()
        for _, group in groupby(entries, key=lambda row: row.key):
            rows = list(group)
            ids, sizes, labels = (np.array([getattr(row, x) for row in rows], np.int64) for x in ("set_id", "n", "label"))
            pairs = possible_links(sizes, [row.sketch for row in rows], labels, percent, nearest)
            found.update((int(ids[i]), int(ids[j]), differ) for i, j, differ in pairs)
            if len(found) > 100_000:
                yield pd.DataFrame(list(found), columns=["src", "dst", "differ"], dtype="int64")
                found = set()
        yield pd.DataFrame(list(found), columns=["src", "dst", "differ"], dtype="int64")

    ordered = rows.repartition("key").sortWithinPartitions("key", "set_id")
    pairs = ordered.mapInPandas(compare, "src long, dst long, differ long")
    if nearest:
        return pairs.groupBy("src").agg(F.min_by("dst", F.struct("differ", "dst")).alias("dst"))
    return pairs.select("src", "dst").distinct()


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each group of near copies."""
    copies = stored(similar_groups(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti")


def similar_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85% common four-word shingles."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
