"""Texts within two edits of each other, found by equality joins.

Two short texts at most two edits apart become equal when up to two characters are deleted from each,
so every text is indexed under all such remainders.  That gets large for long texts; those are cut
into three segments instead, of which two edits leave one intact, at most two places away.  Texts
of a length between the two kinds are indexed under both.  Only texts that share a key are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
# Texts up to LONG + MOST_EDITS characters are indexed by remainders, from LONG on by segments.
LONG = 40
SEGMENTS = MOST_EDITS + 1


def _numbers(first: int | Column, last: int | Column) -> Column:
    return F.sequence(F.lit(first) if isinstance(first, int) else first, F.lit(last) if isinstance(last, int) else last)


def _shortened(text: Column) -> Column:
    """The text with each one of its characters deleted."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    none = F.array().cast("array<string>")
    return F.when(F.char_length(text) > 0, F.transform(_numbers(1, F.char_length(text)), cut)).otherwise(none)


def _remainders(text: Column) -> Column:
    """Hashes of the text with up to two characters deleted."""
    once = F.array_distinct(_shortened(text))
    every = F.concat(F.array(text), once, F.flatten(F.transform(once, _shortened)))
    return F.array_distinct(F.transform(every, lambda x: F.xxhash64(x)))


def _segment(length: Column, i: Column) -> tuple[Column, Column]:
    """Where segment ``i`` of a text of ``length`` characters starts, from 0, and its length."""
    start, end = F.floor(length * i / SEGMENTS), F.floor(length * (i + 1) / SEGMENTS)
    return start.cast("int"), (end - start).cast("int")


def _own_segments(text: Column) -> Column:
    length = F.char_length(text)

    def key(i: Column) -> Column:
        start, size = _segment(length, i)
        return F.xxhash64(length, i, F.substring(text, start + 1, size))

    return F.transform(_numbers(0, SEGMENTS - 1), key)


def _possible_segments(text: Column) -> Column:
    """The keys under which texts at most two edits away may hold an intact segment of this one."""

    def keys(length: Column) -> Column:
        def places(i: Column) -> Column:
            start, size = _segment(length, i)
            moved = lambda by: F.xxhash64(length, i, F.substring(text, F.greatest(start + by, F.lit(0)) + 1, size))
            return F.transform(_numbers(-MOST_EDITS, MOST_EDITS), moved)

        return F.flatten(F.transform(_numbers(0, SEGMENTS - 1), places))

    lengths = _numbers(F.char_length(text) - MOST_EDITS, F.char_length(text) + MOST_EDITS)
    return F.array_distinct(F.flatten(F.transform(lengths, keys)))


def _named(texts: DataFrame, col: str) -> DataFrame:
    return texts.select(F.xxhash64(col).alias(f"_{col}"), col)


def _keyed(texts: DataFrame, col: str, segments: Column) -> DataFrame:
    none = F.array().cast("array<bigint>")
    size = F.char_length(col)
    short = F.when(size <= LONG + MOST_EDITS, _remainders(F.col(col))).otherwise(none)
    keys = F.concat(short, F.when(size >= LONG, segments).otherwise(none))
    return texts.select(F.xxhash64(col).alias(f"_{col}"), F.explode(keys).alias("key"))


def near_pairs(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """Every text of ``texts`` with every one of ``listed`` at most two edits away, and the ``edits``.

    Each table has one column of distinct texts that are not NULL, named differently in the two.  An
    edit inserts, deletes or replaces one character."""
    (a,), (b,) = texts.columns, listed.columns
    one = _keyed(texts, a, _possible_segments(F.col(a)))
    other = _keyed(listed, b, _own_segments(F.col(b)))
    # A text has hundreds of keys, which size estimates do not foresee: such a table is never broadcast,
    # and its rows carry hashes of the texts.
    met = one.join(other.hint("merge"), "key").select(f"_{a}", f"_{b}").distinct()
    pairs = met.join(_named(texts, a), f"_{a}").join(_named(listed, b), f"_{b}").select(a, b)
    return pairs.withColumn("edits", F.levenshtein(a, b, MOST_EDITS)).where("edits >= 0")
