"""Removal of word sequences that occur earlier in the corpus, by seed and extend.

Seeds are winnowed anchors: of the short word n-grams in every window of
``min_words`` words, the one with the smallest hash.  Equal windows choose equal
anchors, so only anchors that occur more than once can lie in a repeat.  Around
those, the match is extended both ways as far as a window of ``min_words`` words
holding the anchor can reach, and each extended window is held against its first
occurrence.  All occurrences of an anchor are compared with the first one through
a grouped minimum, never pair by pair, so a passage found in a third of all
documents costs no more per occurrence than one found twice.  Overlapping repeats
of a document are joined into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.identity import with_identity
from strata.llm.words import chunks, hash_ranges, signed, split_words, windows

ANCHOR_WORDS = 5
#: A word's place is its document's 24-bit tag followed by 38 bits of position.
_POSITION_BITS = 38

_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each short n-gram, and the smallest one in each window, for one text."""
    starts = np.arange(len(hashes) - ANCHOR_WORDS + 1)
    grams = hash_ranges(hashes, starts, starts + ANCHOR_WORDS)
    return grams, _sliding(grams, min_words - ANCHOR_WORDS + 1, np.minimum)


def _places(batch: pa.RecordBatch, row: int, positions: np.ndarray) -> np.ndarray:
    return (np.int64(batch.column("_tag")[row].as_py()) << _POSITION_BITS) | positions


def _anchor_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            found = []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                if b - a < min_words:
                    continue
                grams, least = _anchors(words.hashes[a:b], min_words)
                width = min_words - ANCHOR_WORDS + 1
                padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
                at = np.flatnonzero(grams == _sliding(padded, width, np.maximum))
                found.append((grams[at], np.full(len(at), batch.column("_doc")[row].as_py()), _places(batch, row, at)))
            if found:
                anchor, doc, place = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(signed(anchor)), pa.array(doc), pa.array(place)], ["anchor", "doc", "place"])

    return rows


def _window_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            found = []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                seeds = batch.column("_seeds")[row].values
                if seeds is None or b - a < min_words:
                    continue
                own = words.hashes[a:b]
                _, least = _anchors(own, min_words)
                at = np.flatnonzero(np.isin(signed(least), seeds.to_numpy()))
                first, second = hash_ranges(own, at, at + min_words), hash_ranges(own ^ np.uint64(0x5DEECE66D), at, at + min_words)
                found.append((first, second >> np.uint64(33), np.full(len(at), batch.column("_doc")[row].as_py()), _places(batch, row, at)))
            if found:
                one, two, doc, place = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(one)), pa.array(two.astype(np.int32)), pa.array(doc), pa.array(place)], ["hash", "check", "doc", "place"])

    return rows


def _kept_rows(min_words: int, schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            counts, kept, spans = [], [], []
            for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                repeats = batch.column("_repeats")[row].values
                starts = np.sort(repeats.to_numpy()) if repeats is not None else np.zeros(0, np.int64)
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + min_words, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
                data = words.data
                kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(words.starts[a:b][~gone], words.ends[a:b][~gone])).decode() if len(starts) or b > a else "")
                counts.append((b - a, int(gone.sum())))
                spans.append([{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])])
            new = {"kept_text": kept, "n_words": [c[0] for c in counts], "n_removed": [c[1] for c in counts], "repeats": spans}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name).cast(f.type) for f in schema], schema=schema)

    return rows


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one; windows are judged on the texts as given.  ``docs`` needs
    ``doc_id`` and ``text``.  Returns ``doc_id``, ``text`` and:

    * ``kept_text``: the words that stay, joined by one space,
    * ``n_words``, ``n_removed``: counts of words,
    * ``repeats``: the maximal repeats as word ranges ``[start, end)``.

    A null or empty text has no words and keeps an empty text.  Null ids come
    last.  Rows that repeat both id and text count as one document and get the
    same result.  Other columns are ignored, so their names can't clash.
    """
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be at least {ANCHOR_WORDS}")
    docs = with_identity(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    docs = docs.repartition("_doc", "_tag")  # shuffled once: every step below reads this exchange again

    def repeated(rows: DataFrame, *key: str) -> DataFrame:
        """The rows whose key occurs at more than one place, with the first of these places."""
        rows = rows.repartition(*key)
        place = F.struct("doc", "place")
        ends = rows.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
        return rows.join(ends.select(*key, "first"), list(key))

    def by_document(rows: DataFrame, value: str, name: str) -> DataFrame:
        tag = F.shiftright("place", _POSITION_BITS)
        return rows.groupBy(F.col("doc").alias("_doc"), tag.alias("_tag")).agg(F.collect_set(value).alias(name))

    anchors = docs.mapInArrow(_anchor_rows(min_words), "anchor long not null, doc long not null, place long not null")
    seeds = by_document(repeated(anchors, "anchor"), "anchor", "_seeds")
    grown = docs.join(seeds, ["_doc", "_tag"]).mapInArrow(_window_rows(min_words), "hash long not null, check int not null, doc long not null, place long not null")
    later = repeated(grown, "hash", "check").where(F.struct("doc", "place") > F.col("first"))
    position = F.col("place").bitwiseAND((1 << _POSITION_BITS) - 1)
    repeats = by_document(later.withColumn("position", position), "position", "_repeats")

    fields = [pa.field("doc_id", pa.int64()), pa.field("text", pa.string()), pa.field("kept_text", pa.string()), pa.field("n_words", pa.int64()),
              pa.field("n_removed", pa.int64()), pa.field("repeats", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
    schema = T.StructType([*docs.select("doc_id", "text").schema, T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("repeats", _SPANS)])
    return docs.join(repeats, ["_doc", "_tag"], "left").mapInArrow(_kept_rows(min_words, pa.schema(fields)), schema)
