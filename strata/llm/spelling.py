"""Spelling variants: words one edit apart, grouped under the form that is used most.

The words one edit away from a word are far too many to look up in a table that is
spread over a cluster.  So each word's edits are first tested where the word lies,
against Bloom filters of the vocabulary, one for each word length.  Hardly any edit that
isn't a word passes, and only those that pass are shuffled to an exact join.

A filter block is 512 bits, of which a word sets one in each of eight 64-bit lanes.
All filters together take two bytes a word.  A vocabulary above ``MAX_WORDS`` is
filtered in several rounds, so what is broadcast at once stays below a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import written
from strata.llm.words import mix, text_buffers

#: Words in the filters of one round, at most: 32 MB are broadcast.
MAX_WORDS = 16_000_000
WORDS_PER_BLOCK, LANES = 32, 8
#: Words of this many code points or more share the last filter.
LONGEST = 40
#: Edits tested at once.
CHUNK_EDITS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def latin_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 7) -> DataFrame:
    """Return (``id_col``, ``word``): every run of ``min_length`` Latin letters or more, with A-Z as a-z.

    A null text has none.  Accented capitals stay as they are.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return (``word``, ``n``): the distinct words of the ``word`` column that are long and frequent enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class _Letters:
    """Code points of a batch of words, with what hashing any edit of them takes."""

    def __init__(self, words: pa.Array) -> None:
        offsets, data = text_buffers(words)
        first = (data & 0xC0) != 0x80  # bytes that begin a code point
        self.points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        self.start = np.concatenate(([0], np.cumsum(first)))[offsets]
        self.length = np.diff(self.start)
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.at = np.arange(len(self.points)) - self.start[self.word]
        self.power = self.powers(_BASE)[self.at]
        terms = self.value(self.points) * self.power
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        self.sums = total[self.start[1:]] - total[self.start[:-1]]
        self.before = total[:-1] - total[self.start[self.word]]
        self.after = self.sums[self.word] - self.before - terms

    def powers(self, base: int) -> np.ndarray:
        p = np.full(int(self.length.max(initial=0)) + 1, base, np.uint64)
        p[0] = 1
        return np.cumprod(p)

    @staticmethod
    def value(points: np.ndarray) -> np.ndarray:
        return mix(points.astype(np.uint64) + np.uint64(0x1F83D9ABFB41BD6B))

    def hashes(self) -> np.ndarray:
        return _finish(self.sums, self.length)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """(place, hash) of each word left when one letter goes; of equal neighbours only the first goes."""
        place = np.flatnonzero((self.at == 0) | (self.points != np.roll(self.points, 1)))
        inverse = np.uint64(pow(_BASE, -1, 2**64))
        return place, _finish(self.before[place] + self.after[place] * inverse, self.length[self.word[place]] - 1)

    def replacements(self, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place, letter, hash) of each word made by putting a later letter of the alphabet in a place."""
        value, step = self.value(alphabet), max(1, CHUNK_EDITS // max(1, len(alphabet)))
        for low in range(0, len(self.points), step):
            here = np.arange(low, min(low + step, len(self.points)))
            place, letter = np.nonzero(alphabet[None, :] > self.points[here, None])
            place += low
            rest = self.before[place] + self.after[place]
            yield place, letter, _finish(rest + value[letter] * self.power[place], self.length[self.word[place]])


def _finish(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return mix(sums + lengths.astype(np.uint64) * np.uint64(0x5BE0CD19137E2179))


class LengthFilters:
    """Blocked Bloom filters, one for each word length, in one array of 64-bit lanes."""

    def __init__(self, words_by_length: dict[int, int]) -> None:
        counts = np.array([words_by_length.get(i, 0) for i in range(LONGEST + 1)])
        self.blocks = -(-counts // WORDS_PER_BLOCK)
        self.first = np.concatenate(([0], np.cumsum(self.blocks)[:-1]))
        self.lanes = np.zeros((int(self.blocks.sum()), LANES), np.uint64)

    def block(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        shard = np.minimum(lengths, LONGEST)
        spread = (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
        return self.first[shard] + ((spread * self.blocks[shard].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)

    @staticmethod
    def bit(hashes: np.ndarray, lane: int) -> np.ndarray:
        return (hashes >> np.uint64(6 * lane)) & np.uint64(63)

    def passing(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be words of that length."""
        left = np.flatnonzero(self.blocks[np.minimum(lengths, LONGEST)] > 0)
        block, hashes = self.block(hashes[left], lengths[left]), hashes[left]
        for lane in range(LANES):
            found = np.flatnonzero((self.lanes[block, lane] >> self.bit(hashes, lane)) & np.uint64(1))
            left, block, hashes = left[found], block[found], hashes[found]
        return left


def _filter_rows(filters: LengthFilters):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _Letters(batch.column(0))
            hashes = letters.hashes()
            bits = [np.uint64(1) << filters.bit(hashes, lane) for lane in range(LANES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filters.block(hashes, letters.length)), *(pa.array(b.view(np.int64)) for b in bits)], ["block", *(f"l{i}" for i in range(LANES))])

    return rows


def _build_filters(words: DataFrame) -> LengthFilters:
    """Filters of the ``word`` column; tasks send one row for each block they touch."""
    counts = words.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("size")).count().collect()
    filters = LengthFilters({r["size"]: r["count"] for r in counts})
    names = [f"l{i}" for i in range(LANES)]
    rows = words.select("word").mapInArrow(_filter_rows(filters), "block long, " + ", ".join(f"{n} long" for n in names))
    found = rows.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()
    filters.lanes[found["block"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names]).view(np.uint64)
    return filters


def _edit_rows(filters, alphabet: np.ndarray):
    """Edits of each word that pass the broadcast ``filters``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = filters.value
        for batch in batches:
            letters, words = _Letters(batch.column("word")), batch.column("word").to_pylist()
            place, hashes = letters.deletions()
            found = place[known.passing(hashes, letters.length[letters.word[place]] - 1)]
            parts = [(found, [""] * len(found))]
            for place, letter, hashes in letters.replacements(alphabet):
                found = known.passing(hashes, letters.length[letters.word[place]])
                parts.append((place[found], [chr(c) for c in alphabet[letter[found]]]))
            for found, letter in parts:
                word, at = letters.word[found], letters.at[found]
                edits = [words[w][:i] + c + words[w][i + 1 :] for w, i, c in zip(word.tolist(), at.tolist(), letter)]
                yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(word)), batch.column("n").take(pa.array(word)), pa.array(edits, pa.string())], ["word", "n", "edit"])

    return rows


def near_words(words: DataFrame) -> DataFrame:
    """Return (``word``, ``n``, ``near``, ``near_n``): pairs of words that one inserted, deleted or replaced letter tells apart.

    ``words`` holds distinct words with their counts ``n``.  Each pair comes once: a
    word with the shorter one it contains, or with the one whose letter is later in
    code-point order.
    """
    session = words.sparkSession
    points = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in points), np.uint32)
    rounds = max(1, -(-words.count() // MAX_WORDS))
    passed = None
    for number in range(rounds):
        part = words if rounds == 1 else words.where(F.pmod(F.xxhash64("word"), F.lit(rounds)) == number)
        filters = session.sparkContext.broadcast(_build_filters(part))
        found = words.select("word", "n").mapInArrow(_edit_rows(filters, alphabet), "word string, n long, edit string")
        found = found.join(part.select(F.col("word").alias("near"), F.col("n").alias("near_n")), F.col("edit") == F.col("near")).drop("edit")
        passed = found if passed is None else passed.unionByName(found)
    return passed


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``form`` from ``word`` to the last one, ``root``, in steps that double in length."""
    links = written(links.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = written(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Give each word the near word that it is most likely a misspelling of.

    ``words`` holds distinct words with their counts ``n``, as ``vocabulary`` returns
    them.  ``form`` is the most frequent near word, ties to the first in code-point
    order, if it is at least ``ratio`` times as frequent as the word; else null.
    ``root`` is where following the forms ends.  ``n_near`` counts all near words and
    ``form_n`` is the form's count.  An empty vocabulary gives no rows.
    """
    words = written(words.select("word", F.col("n").cast("long")))
    both_ways = near_words(words).selectExpr("stack(2, word, n, -near_n, near, near, near_n, -n, word) as (word, n, minus_n, near)")
    alone = words.select("word", "n", F.lit(None).cast("long").alias("minus_n"), F.lit(None).cast("string").alias("near"))
    rows = both_ways.unionByName(alone).select("word", "n", F.when(F.col("near").isNotNull(), F.struct("minus_n", "near")).alias("other"))
    best = rows.groupBy("word").agg(F.first("n").alias("n"), F.count("other").alias("n_near"), F.min("other").alias("best"))
    kept = -F.col("best.minus_n") >= ratio * F.col("n")
    best = written(best.select("word", F.when(kept, F.col("best.near")).alias("form"), "n", "n_near", F.when(kept, -F.col("best.minus_n")).alias("form_n")))
    roots = _last_forms(best.where("form is not null"))
    return best.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
