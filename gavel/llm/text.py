"""Words, shingles and stored intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.session import stored as stored

#: Characters between words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x09-\x0D ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column, blanks: str = BLANKS) -> Column:
    """The words of a text as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), blanks), "")


def shingle_hashes(words: str, size: int) -> Column:
    """A 64-bit hash for each run of ``size`` words in the array column named
    ``words``, in text order. A shorter text has one: that of all its words."""
    def at(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get(F.col(words), i + k) for k in range(1, size)))

    n = F.size(words)
    return F.slice(F.transform(F.col(words), at), F.lit(1), F.greatest(n - (size - 1), F.least(n, F.lit(1))))


def exploded(array: str) -> Column:
    """One row per element. For a plain ``explode`` Spark adds a filter on the
    array's size below the projection that computes it, and so computes it
    again for every element; ``explode_outer`` has no such filter. An empty
    array gives one null, which a join on the element drops."""
    return F.explode_outer(array)
