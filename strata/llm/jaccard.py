"""Similarity join on word n-gram sets, split by set size into a light and a heavy part.

Two documents link when their sets of word n-grams have a Jaccard similarity of at
least ``percent`` / 100.  Candidates come from two kinds of posting:

* **Light, small sets.**  If two sets link, their intersection is a subset of each
  that misses few elements.  Small sets post all their subsets of every size that an
  intersection can have.
* **Heavy, large sets.**  A fixed rule splits the n-gram space into more blocks than
  two linked sets can have differing elements, so at least one block holds the same
  elements in both.  Large sets post one entry per block to inverted lists, which are
  then scanned.  A linked set shares at least as many lists as it has blocks to spare;
  sets that share fewer, as those with one common passage do, are left out of the scan.

The boundary is the largest set size at which listing subsets costs no more than
scanning lists.  Lists are scanned against their first member only, which gives
clusters of documents that might link; within these, intersections are counted in
blocks of bounded size and the exact threshold is applied.  A cluster too large for
one block is mostly a chain of documents that have little in common with each other,
so it is compared by its lists' first members instead: two documents that link share
a list, and thus its first member.  Equal texts are joined once, by their first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graph import components, written
from strata.llm.identity import NO_ID
from strata.llm.prefilter import only_likely
from strata.llm.words import chunks, hash_ranges, mix, signed, split_words, windows

#: What scanning one inverted list costs, in subsets listed.
SCAN_COST = 8
#: Ways to split n-grams into blocks before single n-grams are posted, and more kinds of posting than a set can have.
_SPLITS, KINDS = 3, 4096
#: Documents and bytes of text in one block of a comparison, on average at most.
BLOCK_DOCS, BLOCK_BYTES = 2_000, 3_000_000
#: Bytes of text whose n-grams are hashed at once, and rows of a comparison that are judged at once.
CHUNK_BYTES, CHUNK_ROWS = 500_000, 256
#: N-grams shared by more documents than this are counted by matrix product.
HEAVY_LIST = 64


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _blocks(top: int, percent: int) -> tuple[int, int]:
    """(blocks, spare blocks) for pairs whose smaller set has up to ``top`` elements.

    Blocks exceed the elements in which a pair can differ by one and the spare ones.
    """
    differ = top * (100 - percent) // percent
    spare = max(2, differ // 4)
    return differ + 1 + spare, spare


@cache
def boundary(percent: int) -> int:
    """Largest set size for which listing subsets costs no more than scanning lists."""
    size = 1
    while sum(comb(size + 1, c) for c in range(_least_overlap(size + 1, percent), size + 2)) <= SCAN_COST * _blocks(size + 1, percent)[0]:
        size += 1
    return size


@cache
def _bands(percent: int, size: int) -> tuple[tuple[int, int, int], ...]:
    """(band, blocks, spare blocks) under which a large set of this size is posted."""
    low, band, below = boundary(percent) + 1, 0, 0
    growth = max(125, 10_000 // percent + 1)  # a set's partners lie in its own band or a neighbouring one
    while size >= (high := low * growth // 100 + 1):
        low, band, below = high, band + 1, low
    own = [(band, *_blocks(high - 1, percent))]
    return tuple(own + [(band - 1, *_blocks(low - 1, percent))] if band and _least_overlap(size, percent) < low else own)


def _block_postings(grams: np.ndarray, band: int, count: int, spare: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(keys, split, least number of them that a linked set shares) for one band.

    Two linked sets agree on more than ``spare`` blocks.  Only if a set has more
    empty blocks than that can all of these be empty, in both sets; such sets post
    under another split too, and in the end under single n-grams.
    """
    for split in range(_SPLITS):
        salt = np.uint64((band * (_SPLITS + 1) + split + 1) << 40)
        block = ((mix(grams + salt) >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        sums, filled = np.zeros(count, np.uint64), np.zeros(count, bool)
        np.add.at(sums, block, grams)
        filled[block] = True
        least = spare + 1 - (count - int(filled.sum()))
        yield mix(sums + salt + np.arange(count, dtype=np.uint64))[filled], split, max(1, least)
        if least > 0:
            return
    salt = np.uint64((band * (_SPLITS + 1) + _SPLITS + 1) << 40)
    yield mix(np.sort(grams)[: count - spare] + salt), _SPLITS, 1


def postings(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's postings, and the kind of each.

    Two sets that link have a kind of which each shares at least as many keys as
    the kind demands, which is ``kind // KINDS``.
    """
    size, found = len(grams), []
    total = grams.sum(dtype=np.uint64)
    for c in range(_least_overlap(size, percent), min(size, boundary(percent)) + 1):
        gone = np.array(list(combinations(range(size), size - c)), np.int64).reshape(comb(size, c), size - c)
        found.append((mix(total - grams[gone].sum(axis=1, dtype=np.uint64) + np.uint64(c)), KINDS))
    if size > boundary(percent):
        for band, count, spare in _bands(percent, size):
            for keys, split, least in _block_postings(grams, band, count, spare):
                found.append((keys, least * KINDS + band * (_SPLITS + 1) + split + 1))
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([k for k, _ in found]), np.repeat([kind for _, kind in found], [len(k) for k, _ in found])


def gram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes; a shorter text is one n-gram as a whole."""
    words = split_words(texts, lower=True)
    starts, grams = windows(words, length)
    cut = np.searchsorted(starts, words.first)
    sets = []
    for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        own = grams[cut[row] : cut[row + 1]] if b - a >= length else hash_ranges(words.hashes[a:b], np.zeros(min(1, b - a), np.int64), np.full(min(1, b - a), b - a))
        sets.append(np.unique(own))
    return sets


def _sizes(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            sizes = pa.array([len(s) for s in gram_sets(batch.column("text"), length)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), sizes], ["_doc", "n_shingles"])

    return rows


def _posting_rows(length: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            keys, kinds = zip(*(postings(s, percent) for s in gram_sets(batch.column("text"), length)))
            docs = np.repeat(batch.column("_doc").to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(keys))), pa.array(docs), pa.array(np.concatenate(kinds))], ["key", "doc", "kind"])

    return rows


def _set_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            sets = gram_sets(batch.column("text"), length)
            grams = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), pa.array(signed(np.concatenate(sets))))
            yield pa.RecordBatch.from_arrays([batch.column("_doc"), batch.column("clusters"), grams], ["doc", "clusters", "grams"])

    return rows


def overlaps(owner: np.ndarray, grams: np.ndarray, docs: int) -> np.ndarray:
    """Number of n-grams that each two of ``docs`` documents share, as a square matrix."""
    order = np.argsort(grams, kind="stable")
    owner, grams = owner[order], grams[order]
    begins = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else np.zeros(0, np.int64)
    length = np.diff(np.concatenate((begins, [len(grams)])))
    shared = np.zeros((docs, docs), np.float32)
    heavy = np.flatnonzero(length > HEAVY_LIST)
    for some in np.array_split(heavy, len(heavy) // 1000 + 1):
        member = np.zeros((docs, len(some)), np.float32)
        for column, i in enumerate(some):
            member[owner[begins[i] : begins[i] + length[i]], column] = 1
        shared += member @ member.T
    light = np.repeat(length <= HEAVY_LIST, length)
    owner, grams = owner[light], grams[light]
    for step in range(1, HEAVY_LIST):
        same = np.flatnonzero(grams[step:] == grams[:-step])
        if not len(same):
            break
        pairs, times = np.unique(owner[same] * docs + owner[same + step], return_counts=True)
        shared.ravel()[pairs] += times
        pairs = pairs % docs * docs + pairs // docs
        shared.ravel()[pairs] += times
    return shared


def _links(percent: int):
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        docs, sets = frame["doc"].to_numpy(), frame["grams"].tolist()
        size = np.array([len(s) for s in sets])
        owner, grams = np.repeat(np.arange(len(docs)), size), np.concatenate(sets)
        while True:  # leave out documents too few of whose n-grams occur in any other
            _, inverse, count = np.unique(grams, return_inverse=True, return_counts=True)
            common = np.bincount(owner[count[inverse] > 1], minlength=len(docs))
            live = 100 * common >= percent * size
            keep = live[owner]
            if keep.all():
                break
            owner, grams = owner[keep], grams[keep]
        ids = np.unique(owner)
        if len(ids) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        keep = count[inverse] > 1
        shared = overlaps(np.searchsorted(ids, owner[keep]), grams[keep], len(ids))
        linked = np.zeros(shared.shape, bool)
        for at in range(0, len(ids), CHUNK_ROWS):
            some = shared[at : at + CHUNK_ROWS].astype(np.int64)
            both = size[ids][at : at + CHUNK_ROWS, None] + size[ids][None, :]
            linked[at : at + CHUNK_ROWS] = 100 * some >= percent * (both - some)
        np.fill_diagonal(linked, True)
        label = np.arange(len(ids))
        while True:
            new = np.array([label[row].min() for row in linked])
            new = new[new]
            if (new == label).all():
                break
            label = new
        moved = label != np.arange(len(ids))
        return pd.DataFrame({"a": docs[ids[moved]], "b": docs[ids[label[moved]]]})

    return links


def _with_head(lists: DataFrame) -> DataFrame:
    """Lists of two documents or more, with the first document of each as ``head``."""
    members = Window.partitionBy("key")
    return lists.withColumns({"head": F.min("doc").over(members), "last": F.max("doc").over(members)}).where("head <> last").drop("last")


def _with_parts(members: DataFrame) -> DataFrame:
    """Add ``parts``, the blocks that a cluster's documents are dealt to; clusters of one document go."""
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    clusters = members.groupBy("cluster").agg(parts.alias("parts"), F.count("*").alias("docs")).where("docs > 1")
    return members.join(clusters.drop("docs"), "cluster")


def comparisons(heads: DataFrame, likely: DataFrame, unique: DataFrame) -> DataFrame:
    """The clusters in which each document is compared with others, as ``clusters`` beside the columns that identify it.

    ``heads`` has documents with the first members of their lists, ``likely`` the
    components of that graph, and ``unique`` one document for each text.
    """
    chained = likely.unionByName(likely.select(F.col("root").alias("node"), "root").distinct()).toDF("_doc", "cluster")
    chained = written(_with_parts(chained.join(unique, "_doc")))
    large = written(chained.where("parts > 1").select(*unique.columns))
    around = heads.unionByName(heads.select(F.col("head").alias("doc"), "head").distinct()).toDF("_doc", "cluster")
    members = chained.where("parts = 1").unionByName(_with_parts(around.join(large, "_doc")))
    return members.groupBy("_doc", "_h1", "_h2").agg(F.collect_list(F.struct("cluster", "parts")).alias("clusters"))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    A-Z count as a-z.  A document's set holds its distinct runs of ``length``
    words, or its whole word sequence if that is shorter.  Returns one row for
    each row of ``docs``: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id that is reachable over links, itself included.

    Null, empty and blank texts have an empty set and link with nothing.  Null ids
    sort last, and such a row's component id is null unless it links to another id.
    Rows that repeat an id count as one document, whose texts are joined by it.
    Only ``doc_id`` and ``text`` are read, so other columns can't clash.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    same_text = [F.xxhash64("text").alias("_h1"), F.hash("text").alias("_h2")]
    texts = docs.select("_doc", *same_text, F.octet_length("text").alias("bytes"), F.col("text").rlike(r"[^ \t-\r]").alias("any"))
    firsts = texts.groupBy("_h1", "_h2").agg(F.min("_doc").alias("first"))
    copies = texts.where("any").join(firsts, ["_h1", "_h2"]).where("_doc <> first").select(F.col("_doc").alias("a"), F.col("first").alias("b"))

    lists = docs.mapInArrow(_posting_rows(length, percent), "key long not null, doc long not null, kind long not null")
    shared = _with_head(lists).withColumn("keys", F.count("*").over(Window.partitionBy("doc", "kind")))
    shared = shared.where(F.col("keys") >= F.floor(F.col("kind") / KINDS)).select("key", "doc")
    heads = written(_with_head(shared).where("doc <> head").select("doc", "head").distinct())
    likely = components(heads)

    unique = texts.join(firsts, ["_h1", "_h2"]).where("_doc = first").drop("first", "any").distinct()
    members = written(comparisons(heads, likely, unique))
    sets = only_likely(docs, members, "_doc").withColumns(dict(zip(("_h1", "_h2"), same_text))).join(members, ["_doc", "_h1", "_h2"]).mapInArrow(
        _set_rows(length), "doc long, clusters array<struct<cluster:long,parts:int>>, grams array<long>")
    sets = sets.withColumn("its", F.explode("clusters")).select("doc", "its.cluster", "its.parts", "grams")

    own = F.pmod(F.xxhash64("doc"), "parts")
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pairs = pairs.groupBy("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = pairs.applyInPandas(_links(percent), "a long, b long")

    joined = components(found.unionByName(copies))
    result = docs.mapInArrow(_sizes(length), "_doc long not null, n_shingles long not null").join(joined, F.col("_doc") == F.col("node"), "left")
    known = lambda c: F.when(c != NO_ID, c)
    return result.select(known(F.col("_doc")).alias("doc_id"), "n_shingles", known(F.coalesce("root", "_doc")).alias("component_id"))
