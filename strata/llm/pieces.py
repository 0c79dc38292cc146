"""Encoding into subword pieces with the N best segmentations, and exact decoding.

A text is a lattice in which every vocabulary piece that matches at a place is an
edge with the piece's log-probability.  A forward Viterbi pass gives the best score from the
start to every node.  These scores are exact estimates of what is left to gain for an
A* search that walks backwards from the end, so the search takes up complete paths in
falling order of score and never widens a path that isn't among the N best.

A merging model orders its pieces by rank, which says nothing about how likely they
are.  ``weigh`` therefore counts the pieces that the model itself makes of all texts.

No piece reaches from a word into the space after it.  The lattice therefore falls
into units, spaces followed by other characters, that are solved once for all their
occurrences in a batch and put together again for each text.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import byte_values, chunks, range_hasher, text_buffers

#: Added to each piece's count, so that a piece that no text shows can still be used.
SMOOTHING = 0.1
#: What a character outside the vocabulary costs beyond the worst piece.
UNKNOWN_COST = 10.0
PREFIX_BITS = 21
#: Leading bits of a hash by which a piece is looked up, so that few pieces share them.
PLACE_BITS = 18
_PREFIX_MASK = np.uint64((1 << PREFIX_BITS) - 1)
#: Text bytes encoded at once: a unit that occurs again among them is solved once.
BATCH_BYTES = 500_000
#: Distinct units that are counted before the model cuts them into pieces.
COUNTED_UNITS = 100_000
#: How far apart rounding can put two ways that are equally good.
ROUNDING = 1e-6
UNIT_START = re.compile("(?<! ) ")
#: Bytes of a character by its first byte.
_WIDTH = np.repeat(np.array([1, 2, 3, 4], np.int32), [0x80, 0x60, 0x10, 0x10])


@dataclass
class Vocabulary:
    """Pieces in order of their hash; a space stands for the model's word-start mark."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    places: np.ndarray  # the first piece whose hash has these leading bits or greater ones
    crowd: int  # pieces with the same leading bits, at most
    prefixes: np.ndarray  # marks, by the low bits of their hash, all beginnings of pieces
    longest: int
    byte_ids: np.ndarray
    texts: dict[int, bytes]
    model: bytes  # the model's own file

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        texts, byte_ids = {}, np.zeros(256, np.int32)
        plain = []
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value], texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
                if b" " not in texts[i].lstrip(b" "):
                    plain.append(i)
        size = np.array([len(texts[i]) for i in plain])
        ends = np.cumsum(size)
        hashes = range_hasher(byte_values(np.frombuffer(b"".join(texts[i] for i in plain), np.uint8)))(ends - size, ends)
        order = np.argsort(hashes)
        leading = np.bincount((hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64), minlength=1 << PLACE_BITS)
        places = (np.cumsum(leading) - leading).astype(np.int32)
        begins = {texts[i][:n] for i in plain for n in range(1, len(texts[i]) + 1)}
        ends = np.cumsum([len(b) for b in begins])
        prefixes = np.zeros(1 << PREFIX_BITS, bool)
        prefixes[range_hasher(byte_values(np.frombuffer(b"".join(begins), np.uint8)))(np.append(0, ends[:-1]), ends) & _PREFIX_MASK] = True
        return Vocabulary(hashes[order], np.array(plain, np.int32)[order], np.array([model.get_score(i) for i in plain])[order], places, int(leading.max()), prefixes, int(size.max()), byte_ids, texts, model.serialized_model_proto())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are hashes of pieces, and where those pieces are."""
        last = len(self.hashes) - 1
        place = np.minimum(self.places[keys >> np.uint64(64 - PLACE_BITS)], last)
        hit = self.hashes[place] == keys
        for _ in range(1, self.crowd):
            missed = np.flatnonzero(~hit)
            place[missed] = np.minimum(place[missed] + 1, last)
            hit[missed] = self.hashes[place[missed]] == keys[missed]
        return hit, place[hit]

    def decode(self, ids: list[int]) -> str:
        """The text whose segmentation ``ids`` is."""
        return b"".join(self.texts[i] for i in ids)[1:].decode()


def _matches(data: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's unit, and start, size, id and score of all pieces that match, ordered by where they end."""
    unit = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    room = first[1:].astype(np.int32)[unit] - np.arange(len(data), dtype=np.int32)
    hasher, unknown = range_hasher(byte_values(data)), data & 0xC0 != 0x80
    at, found = np.flatnonzero(unknown).astype(np.int32), []
    for size in range(1, vocabulary.longest + 1):
        at = at[room[at] >= size]
        if not len(at):
            break
        key = hasher(at, at + size)
        begun = vocabulary.prefixes[key & _PREFIX_MASK]
        at, key = at[begun], key[begun]
        hit, place = vocabulary.find(key)
        found.append((at[hit], np.full(len(place), size, np.int32), vocabulary.ids[place], vocabulary.scores[place]))
        unknown[at[hit & (_WIDTH[data[at]] == size)]] = False
    rare = np.flatnonzero(unknown).astype(np.int32)
    found.append((rare, _WIDTH[data[rare]], np.full(len(rare), -1, np.int32), np.full(len(rare), vocabulary.scores.min() - UNKNOWN_COST)))
    del hasher, room, unknown  # large, and not needed for sorting
    starts, sizes, ids, scores = (np.concatenate(x) for x in zip(*found))
    found.clear()
    order = np.argsort((starts + sizes) * np.int64(32) - np.minimum(sizes, 31), kind="stable")  # merges the runs of each size
    return unit, starts[order], sizes[order], ids[order], scores[order]


@dataclass
class Lattice:
    """Edges of many units side by side, ordered by the node where they end, and the best way to each node."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    edge_at: np.ndarray  # node j is the end of edges edge_at[j]:edge_at[j + 1]
    best: np.ndarray
    back: np.ndarray

    @staticmethod
    def build(data: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> Lattice:
        """``data`` holds the units' bytes; unit i is ``data[first[i]:first[i + 1]]``.  Node j lies before byte j of
        its unit plus the unit's number, so that each unit has an end of its own."""
        unit, starts, sizes, ids, scores = _matches(data, first, vocabulary)
        depth = starts + sizes - first[unit[starts]]
        starts = starts + unit[starts]
        ends = starts + sizes

        nodes = len(data) + len(first) - 1
        edge_at = np.concatenate(([0], np.cumsum(np.bincount(ends, minlength=nodes))))
        best, back = np.full(nodes, -np.inf), np.full(nodes, -1, np.int32)
        zero = first[:-1] + np.arange(len(first) - 1)
        best[zero] = 0
        if len(data) < 2**15 or depth.max(initial=0) < 2**15:
            depth = depth.astype(np.int16)  # sorted by radix
        by_depth = np.argsort(depth, kind="stable")
        cuts = np.flatnonzero(np.diff(depth[by_depth], prepend=-1)) if len(depth) else np.zeros(0, np.int64)
        for a, b in zip(cuts, np.append(cuts[1:], len(by_depth))):  # all units step forward together
            edges = by_depth[a:b]
            value, to = best[starts[edges]] + scores[edges], ends[edges]
            head = np.flatnonzero(np.diff(to, prepend=-1))
            top = np.maximum.reduceat(value, head)
            best[to[head]] = top
            wins = np.flatnonzero(value == np.repeat(top, np.diff(np.append(head, len(to)))))[::-1]
            back[to[wins]] = edges[wins]  # of equal ways, the one with the longest last piece stays
        return Lattice(starts, ends, ids, scores, edge_at, best, back)

    def best_edges(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(unit, edge) along each unit's best path, in order, and by how much its second best path falls short."""
        units = np.arange(len(first) - 1)
        zero, node = first[:-1] + units, first[1:] + units
        gap, steps = np.full(len(units), np.inf), []
        while len(units):
            edge = self.back[node]
            begin, count = self.edge_at[node], self.edge_at[node + 1] - self.edge_at[node]
            every = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            loss = np.repeat(self.best[node], count) - self.best[self.starts[every]] - self.scores[every]
            loss[every == np.repeat(edge, count)] = np.inf
            gap[units] = np.minimum(gap[units], np.minimum.reduceat(loss, np.cumsum(count) - count))
            steps.append((units, edge))
            node = self.starts[edge]
            live = node > zero[units]
            units, node = units[live], node[live]
        unit, edge = (np.concatenate(x[::-1]) for x in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 2
        order = np.argsort(unit, kind="stable")
        return unit[order], edge[order], gap

    def search(self, begin: int, end: int, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best paths from node ``begin`` to ``end`` as (score, edges), by A* from the end."""
        edge_at = self.edge_at[begin : end + 2].tolist()  # plain numbers, as each is used by itself
        low, high = edge_at[0], edge_at[-1]
        starts, scores, best = self.starts[low:high].tolist(), self.scores[low:high].tolist(), self.best[begin : end + 1].tolist()
        heap: list[tuple] = [(-best[-1], end, 0, 0.0, None)]
        done, order = [], 0
        while heap and len(done) < count:
            _, node, _, behind, path = heapq.heappop(heap)
            if node == begin:
                edges = []
                while path:
                    edges.append(path[0])
                    path = path[1]
                done.append((behind, tuple(edges)))
                continue
            for edge in range(edge_at[node - begin], edge_at[node - begin + 1]):
                order += 1
                score, start = behind + scores[edge - low], starts[edge - low]
                # of equally good ways, the one that is further along goes first
                heapq.heappush(heap, (-round(score + best[start - begin], 6), start, order, score, (edge, path)))
        return done


def _units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, each with a space before it, where units begin, and each text's first unit."""
    offsets, data = text_buffers(texts)
    size = np.diff(offsets)
    begins = offsets + np.arange(len(offsets))
    padded = np.full(begins[-1], 0x20, np.uint8)
    padded[np.repeat(begins[:-1] + 1 - offsets[:-1], size) + np.arange(len(data))] = data
    space = padded == 0x20
    opens = space & ~np.concatenate(([False], space[:-1]))
    opens[begins[:-1]] = True
    first = np.flatnonzero(opens)
    return padded, np.append(first, len(padded)), np.searchsorted(first, begins)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list[tuple[np.ndarray, float, list[tuple[float, list[tuple[int, int, list[int]]]]]]]:
    """For each text: best piece ids, their score, and the next best as (score, edits).

    An edit (at, old, new) replaces ``old`` pieces from position ``at`` of the best segmentation by the ids ``new``.
    """
    data, cuts, text_at = _units(texts)
    if not len(texts):
        return []
    _, example, kind = np.unique(range_hasher(byte_values(data))(cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
    size = np.diff(cuts)[example]
    first = np.concatenate(([0], np.cumsum(size)))
    own = data[np.repeat(cuts[example] - first[:-1], size) + np.arange(first[-1])]
    lattice = Lattice.build(own, first, vocabulary)
    unit, edge, gap = lattice.best_edges(first)

    def spelled(unit: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of edges, unknown characters as bytes, and how many ids each edge has."""
        ids = lattice.ids[edges]
        if ids.min(initial=0) >= 0:
            return ids, np.ones(len(ids), np.int64)
        at = lattice.starts[edges] - unit
        count = np.where(ids < 0, lattice.ends[edges] - lattice.starts[edges], 1)
        out = np.repeat(ids, count)
        rare = np.flatnonzero(out < 0)
        out[rare] = vocabulary.byte_ids[own[(np.repeat(at - np.cumsum(count) + count, count) + np.arange(len(out)))[rare]]]
        return out, count

    pieces, count = spelled(unit, edge)
    length = np.bincount(unit, count, len(size)).astype(np.int64)
    piece_at = np.concatenate(([0], np.cumsum(length)))
    top = lattice.best[first[1:] + np.arange(len(size))]
    known: dict[int, list[tuple[float, list[int]]]] = {}

    def others(k: int) -> list[tuple[float, list[int]]]:
        if k not in known:
            found = lattice.search(int(first[k] + k), int(first[k + 1] + k), n_best)
            known[k] = [(top[k] - score, spelled(np.array(k), np.array(path))[0].tolist()) for score, path in found[1:]]
        return known[k]

    out = []
    for a, b in zip(text_at[:-1], text_at[1:]):
        kinds = kind[a:b]
        lengths = length[kinds]
        place = np.cumsum(lengths) - lengths
        ids = pieces[np.repeat(piece_at[kinds] - place, lengths) + np.arange(lengths.sum())]
        score = float(top[kinds].sum())
        gaps = gap[kinds]
        near = np.argpartition(gaps, min(n_best, len(gaps)) - 1)[:n_best] if n_best > 1 else []
        if len(near) == n_best > 1:  # one unit fewer is enough, unless the last two are equally near
            near = near[gaps[near] <= np.sort(gaps[near])[-2] + ROUNDING]
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for u in near:  # each further segmentation differs in some of these units
            more = [(loss, ((int(place[u]), int(lengths[u]), new),)) for loss, new in others(int(kinds[u]))]
            ways = sorted([(x + y, p + q) for x, p in ways for y, q in [(0.0, ()), *more]], key=lambda w: w[0])[:n_best]
        out.append((ids, score, [(score - loss, sorted(edits)) for loss, edits in ways[1:]]))
    return out


def _parts(text: str) -> Iterator[str]:
    """A very long text in parts that begin where units do."""
    at = 0
    while at < len(text):
        cut = UNIT_START.search(text, at + BATCH_BYTES)
        to = cut.start() if cut else len(text)
        yield text[at:to]
        at = to


def _count_rows(model_file: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        total, units = np.zeros(model.get_piece_size()), Counter()

        def count_pieces() -> None:
            found = model.encode(list(units), num_threads=1)
            times, length = np.fromiter(units.values(), np.int64), np.fromiter(map(len, found), np.int64)
            total[:] += np.bincount(np.fromiter(chain.from_iterable(found), np.int64), np.repeat(times, length), len(total))
            # a single space is counted as an empty text, of which the model makes nothing
            total[model.piece_to_id("▁")] += times[length == 0].sum()
            units.clear()

        for batch in chunks(batches, size=BATCH_BYTES):
            for text in batch.column("text"):
                for part in _parts(" " + (text.as_py() or "")):
                    # without their first space, which the model adds itself; most texts have single spaces only
                    units.update((UNIT_START.split(part) if "  " in part else part.split(" "))[1:])
                    if len(units) > COUNTED_UNITS:
                        count_pieces()
        if units:
            count_pieces()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen].astype(np.int64))], ["piece", "count"])

    return rows


def weigh(docs: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """The vocabulary with each piece's log-probability as its score.

    The pieces that the model makes of every ``text`` are counted in Spark; one number
    for each piece reaches the driver.  Without any text all pieces are equally likely.
    """
    rows = docs.select(F.col("text").cast("string")).mapInArrow(_count_rows(vocabulary.model), "piece int, count long")
    seen = dict(rows.groupBy("piece").agg(F.sum("count")).collect())
    counts = np.array([seen.get(int(i), 0) for i in vocabulary.ids]) + SMOOTHING
    return replace(vocabulary, scores=np.log(counts / counts.sum()))


def _encoded_rows(vocabulary: Vocabulary, n_best: int, names: list[str]):
    edit = pa.struct([("at", pa.int32()), ("old", pa.int32()), ("new", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=BATCH_BYTES):
            found = encode_texts(batch.column("text"), vocabulary, n_best)
            ids = pa.ListArray.from_arrays(np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32), pa.array(np.concatenate([f[0] for f in found])))
            more = pa.array([[{"score": s, "edits": [{"at": a, "old": o, "new": n} for a, o, n in edits]} for s, edits in f[2]] for f in found], other)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), ids, pa.array([f[1] for f in found]), more], [*names, "pieces", "score", "others"])

    return rows


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 3) -> DataFrame:
    """Add ``pieces`` (ids of the best segmentation), its ``score``, and ``others``.

    ``others`` lists the next best segmentations by score, each as edits to the best
    one: from piece ``at``, ``old`` pieces give way to the ids ``new``.  There are
    fewer than ``n_best - 1`` if the text has no more.  Null and empty texts are
    encoded as the single word-start piece.  Columns of ``docs`` with one of
    the added names are replaced; all others stay.
    """
    docs = docs.drop("pieces", "score", "others")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_encoded_rows(vocabulary, n_best, docs.columns),
                           f"{schema}, pieces array<int>, score double, others array<struct<score:double,edits:array<struct<at:int,old:int,new:array<int>>>>>")


def _decoded_rows(vocabulary: Vocabulary, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(vocabulary.texts) + 1
        table = pa.array([vocabulary.texts.get(i, b"") for i in range(size)], pa.binary())
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                lists = part.column("pieces")
                flat = table.take(lists.flatten())
                where = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)
                offsets = np.frombuffer(flat.buffers()[1], np.int32)[: len(flat) + 1]
                data = flat.buffers()[2].to_pybytes() if flat.buffers()[2] else b""
                texts = [data[offsets[a] : offsets[b]][1:].decode() for a, b in zip(where[:-1], where[1:])]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(texts, pa.string())], [*names, "decoded"])

    return rows


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` spells; null pieces give an empty text."""
    encoded = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded_rows(vocabulary, encoded.columns), f"{schema}, decoded string")
