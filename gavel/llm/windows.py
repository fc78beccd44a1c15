"""Find the places of a corpus where long stretches of tokens repeat.

Looking up every window of every text would move many times the corpus. But
each window has a smallest gram (a short stretch, compared by hash), equal
windows have the same one, and neighbouring windows mostly share theirs. So a
text falls into runs of windows with one smallest gram, about one run per 80
bytes for windows of 200 bytes, and only runs whose gram occurs again can hold
a repeat. Those that are equal as a whole are settled by counting. For the
rest the run's content is sent, grouped by gram, to a solver that compares
suffixes exactly. Only for the few grams with too many different runs for one
solver are the windows themselves counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.text import stored

#: Windows of a text that are looked at together; bounds memory for long texts.
PIECE = 1 << 20
#: Shared grams (8 bytes each) up to which every executor gets a copy; more are
#: joined by shuffling.
MAX_BROADCAST_GRAMS = 4_000_000
#: Different runs of one gram that a solver compares. Of a gram with more, all
#: windows are counted instead, which needs no place that holds them together.
MAX_GROUP = 20_000

FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass(frozen=True)
class Unit:
    """``values`` turns a text into one 64-bit number per token. Windows have
    ``window`` tokens and grams ``gram``. ``width`` is a token's size in bytes
    in the content given to the solver."""

    values: Callable[[bytes], np.ndarray]
    content: Callable[[bytes], np.ndarray]
    window: int
    gram: int
    width: int


@dataclass(frozen=True)
class Suffix:
    """A gram's occurrence: what comes ``before`` it (last token first), what
    starts with it (``after``), its place in the text, and the text's id.
    ``copies`` is how many runs in all have the same content."""

    before: bytes
    after: bytes
    at: int
    doc_id: int
    copies: int


class Context:
    """Suffixes with equal surroundings. ``left`` and ``right`` tell how far
    around the gram the text is known to repeat; all such stretches hold the
    gram, so together they are one stretch."""

    def __init__(self, suffixes: list[Suffix]):
        self.suffixes = suffixes
        self.before, self.after = suffixes[0].before, suffixes[0].after
        self.doc_id = min(s.doc_id for s in suffixes)
        self.left = self.right = 0

    def extend(self, left: int, right: int) -> None:
        self.left, self.right = max(self.left, left), max(self.right, right)


def contexts(suffixes: list[Suffix]) -> list[Context]:
    """The suffixes grouped by their surroundings, sorted by what follows."""
    by_text: dict[tuple[bytes, bytes], list[Suffix]] = {}
    for suffix in suffixes:
        by_text.setdefault((suffix.after, suffix.before), []).append(suffix)
    return [Context(by_text[key]) for key in sorted(by_text)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((FACTOR, pow(FACTOR, -1, 2**64))):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretch_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:stop]`` for many stretches at once."""
    powers, inverse = _power_tables(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def word_values(text: bytes) -> np.ndarray:
    """One hash per word; words are separated by ASCII white space."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return stretch_hashes(BYTE_VALUES[codes], edges[::2], edges[1::2])


def _sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        x = best(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return best(x[:-rest], x[rest:]) if rest else x


def runs_of(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The runs of a text: smallest gram, hash of the content, first and last
    window start, place of the gram, and whether the gram occurs again inside."""
    n = len(values)
    positions = np.arange(n - gram + 1)
    grams = stretch_hashes(values, positions, positions + gram)
    width = window - gram + 1
    smallest = _sliding(np.minimum, grams, width)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    last = np.concatenate([first[1:], [len(smallest)]]) - 1
    # A gram is the smallest of a window if it is as small as the largest minimum around it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(grams == _sliding(np.maximum, np.concatenate([edge, smallest, edge]), width))
    place = np.searchsorted(chosen, first)
    while (wrong := np.flatnonzero(grams[chosen[place]] != smallest[first])).size:
        place[wrong] += 1
    found, counts = np.unique(grams[chosen], return_counts=True)
    again = np.isin(smallest[first], found[counts > 1])
    return smallest[first], stretch_hashes(values, first, last + window), first, last, chosen[place], again


RUN_SCHEMA = "gram long, run long, doc_id long, first long, last long, place long, again boolean"
RUN_COLUMNS = [column.split()[0] for column in RUN_SCHEMA.split(", ")]


def _runs(docs: DataFrame, unit: Unit) -> DataFrame:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = []
            for doc_id, text in batch.itertuples(index=False):
                values = unit.values(text.encode())
                for at in range(0, len(values) - unit.window + 1, PIECE):
                    gram, run, *places, again = runs_of(values[at : at + PIECE + unit.window - 1], unit.window, unit.gram)
                    ids = np.full(len(gram), doc_id, np.int64)
                    found.append((gram.view(np.int64), run.view(np.int64), ids, *(place + at for place in places), again))
            if found:
                yield pd.DataFrame(dict(zip(RUN_COLUMNS, map(np.concatenate, zip(*found)))))

    return docs.where("text is not null").select("doc_id", "text").mapInPandas(scan, RUN_SCHEMA)


def _counted_windows(docs: DataFrame, unit: Unit, grams: list[int], earlier_only: bool) -> DataFrame:
    """The repeated windows among those whose smallest gram is in ``grams``,
    as stretches ``doc_id, start, stop``."""
    wanted = np.array(grams, np.int64).view(np.uint64)
    columns = ["gram", "content", "doc_id", "at"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, ...]] = []
        held = 0
        for doc_id, text in (row for batch in batches for row in batch.itertuples(index=False)):
            values = unit.values(text.encode())
            for at in range(0, len(values) - unit.window + 1, PIECE):
                piece = values[at : at + PIECE + unit.window - 1]
                gram, _, first, last, *_ = runs_of(piece, unit.window, unit.gram)
                smallest = np.repeat(gram, last - first + 1)
                starts = np.flatnonzero(np.isin(smallest, wanted))
                if len(starts):
                    content = stretch_hashes(piece, starts, starts + unit.window)
                    found.append((smallest[starts].view(np.int64), content.view(np.int64), np.full(len(starts), doc_id, np.int64), starts + at))
                    held += len(starts)
                if held > PIECE:
                    yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))
                    found, held = [], 0
        if found:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                doc_id, at = batch.sort_values(["doc_id", "at"]).to_numpy().T
                first = np.flatnonzero(np.concatenate([[True], (np.diff(doc_id) != 0) | (np.diff(at) > 1)]))
                last = np.concatenate([first[1:], [len(at)]]) - 1
                yield pd.DataFrame({"doc_id": doc_id[first], "start": at[first], "stop": at[last] + unit.window})

    windows = docs.where("text is not null").select("doc_id", "text").mapInPandas(scan, "gram long, content long, doc_id long, at long")
    counts = windows.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    repeats = stored(counts.where("first_doc < last_doc" if earlier_only else "n > 1").select("gram", "content", "first_doc"), "repeated-windows")
    found = windows.join(repeats, ["gram", "content"])
    if earlier_only:
        found = found.where("doc_id > first_doc")
    return found.select("doc_id", "at").mapInPandas(join_up, "doc_id long, start long, stop long")


def _suffixes(witnesses: DataFrame, docs: DataFrame, unit: Unit) -> DataFrame:
    """The content of runs, a row each."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in batch.itertuples(index=False):
                content = unit.content(text.encode())
                for run in runs:
                    first, stop, place = run["first"], run["last"] + unit.window, run["place"]
                    rows.append((run["gram"], doc_id, first, place - first, run["n"], content[first:stop].tobytes()))
            yield pd.DataFrame(rows, columns=["gram", "doc_id", "first", "place", "n", "data"])

    by_doc = witnesses.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last", "place", "n")).alias("runs"))
    schema = "gram long, doc_id long, first long, place long, n long, data binary"
    return docs.select("doc_id", "text").join(by_doc, "doc_id").mapInPandas(cut, schema)


def repeated_spans(docs: DataFrame, unit: Unit, earlier_only: bool, solve: Callable[[list[Suffix]], Iterator[tuple]]) -> DataFrame:
    """Stretches ``doc_id, start, stop`` of tokens that lie in repeated windows.

    A window counts if it starts anywhere else too, or with ``earlier_only``
    if a document with a smaller id has it. ``solve`` gets the suffixes of one
    gram and yields ``doc_id, start, stop`` by the same rule.
    """
    counts = _runs(docs, unit).groupBy("gram").agg(F.count("*").alias("n"), F.max("again").alias("again"))
    grams = stored(counts.where("n > 1 or again").select("gram"), "shared-grams")
    if grams.count() <= MAX_BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    shared = stored(_runs(docs, unit).join(grams, "gram"), "shared-runs")

    place = F.struct("doc_id", "first", "last", "place")
    kinds = shared.groupBy("gram", "run").agg(F.count("*").alias("n"), F.min(place).alias("w"), F.max("again").alias("again"))
    kinds = stored(kinds.select("gram", "run", "n", "w.*", "again"), "run-kinds")
    repeats = kinds.where("n > 1").select("gram", "run", "n", F.col("doc_id").alias("first_doc"), F.col("first").alias("first_at"))
    whole = shared.join(repeats, ["gram", "run"])
    by_gram = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.max("again").alias("any_again"))
    # At most one in MAX_GROUP runs can add a gram to this list.
    frequent = [row.gram for row in by_gram.where(F.col("kinds") > MAX_GROUP).select("gram").collect()]
    mixed = by_gram.where("kinds > 1 or any_again").where(F.col("kinds") <= MAX_GROUP)
    examples = kinds.select("gram", "n", "doc_id", "first", "last", "place")
    if earlier_only:
        # A document may have the same run twice; neither place settles the other.
        twice = whole.where("doc_id = first_doc and first <> first_at")
        examples = examples.unionByName(twice.select(*examples.columns))
        whole = whole.where("doc_id > first_doc")
    witnesses = examples.join(mixed.select("gram"), "gram")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        found = []
        for _, group in groupby(rows, key=lambda row: row.gram):
            found.extend(solve([suffix for row in group for suffix in _occurrences(row, unit)]))
            if len(found) > 100_000:
                yield pd.DataFrame(found, columns=["doc_id", "start", "stop"])
                found = []
        yield pd.DataFrame(found, columns=["doc_id", "start", "stop"])

    suffixes = _suffixes(witnesses, docs, unit).repartition("gram").sortWithinPartitions("gram")
    partly = suffixes.mapInPandas(compare, "doc_id long, start long, stop long")

    spans = partly.unionByName(whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + unit.window).alias("stop")))
    return spans.unionByName(_counted_windows(docs, unit, frequent, earlier_only)) if frequent else spans


def _occurrences(row: tuple, unit: Unit) -> Iterator[Suffix]:
    """Every place of the gram in a run's content, with its surroundings."""
    width, reach = unit.width, unit.window * unit.width
    data, at = row.data, row.place * unit.width
    gram = data[at : at + unit.gram * width]
    while at >= 0:
        if at % width == 0:
            before = np.frombuffer(data[max(0, at - reach) : at], f"V{width}")[::-1].tobytes()
            yield Suffix(before, data[at : at + reach], row.first + at // width, row.doc_id, row.n)
        at = data.find(gram, at + 1)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, in bytes."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def merge_spans(spans: list) -> list[tuple[int, int]]:
    """Maximal stretches covered by ``spans`` of ``start`` and ``stop``."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text`` and the array ``spans`` of every document; null where
    it has none."""
    by_doc = spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(stored(by_doc, "spans"), "doc_id", "left")
