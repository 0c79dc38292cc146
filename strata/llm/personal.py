"""Personal data in texts: patterns first, then what a skip-chain model adds to them.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are written in
full.  They miss a phone number without its country code, or two card numbers that run
together.  A conditional random field over the numbers and addresses of a document adds
those.  Neighbouring tokens share potentials, and so do tokens far apart that repeat
each other, so a number recognised in one place is recognised in the others too.  Loopy
message passing brings all tokens of a document into agreement.

The model learns from what the patterns find in a bounded sample of documents, and from
the same documents with their numbers written in other ways.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
#: Documents that a model is fitted on, about.
SAMPLE_DOCS = 10_000
#: Tokens taken from each of them, at most.
SAMPLE_TOKENS = 30
#: Rounds of message passing, and how sure the model must be of every token it adds.
ROUNDS, LEAST_BELIEF = 10, 0.8

# Possessive repeats read each character a bounded number of times, however long a run is.
# The last part of each pattern steps over a run that begins no match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"([0-9](?:[ -]?[0-9])++)")
_PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9._%+@-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]*[A-Za-z0-9]|(?<![A-Za-z0-9_.+-])\+?\(?[0-9](?:[0-9().-]*[0-9)])?(?![A-Za-z0-9_@])")
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[^A-Za-z0-9]{0,3}$")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(re.fullmatch("[0-9]{0,3}", p) and int(p or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that match a pattern and pass its check, and those that fail the check, by kind and start."""
    passed, failed = [], []
    for kind, pattern in zip(KINDS, (_EMAIL, _IP, _CARD, _PHONE)):
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        for m in pattern.finditer(text):
            if m.group(1) is None:
                continue
            found = m.group()
            good = True
            if kind == "ip":
                good = _is_ip(found)
            elif kind != "email":
                digits = _digits(found)
                good = 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and _luhn(digits)
            (passed if good else failed).append(Span(kind, *m.span()))
    return passed, failed


# Labels of the model: none, e-mail, IP, and first and further tokens of cards and phones.
_LABELS = 7
_KIND_OF = np.array([-1, 0, 1, 2, 2, 3, 3])
_FIRST = (1, 2, 3, 5)
_FURTHER = np.array([False, False, False, False, True, False, True])
#: Feature numbers: digits 0-20, ten signs, words before (hashed), and a constant.
_SIGNS, _WORDS, _CONSTANT = 21, 31, 95
_FEATURES = 96


def _features(text: str, start: int, token: str, near_left: bool, near_right: bool) -> list[int]:
    digits, (_, mail, domain) = _digits(token), token.partition("@")
    long = len(digits)
    signs = ("+" in token, "(" in token, "." in token, "-" in token, not mail and "(" not in token and _is_ip(token.strip("+-")),
             13 <= long <= 19 and _luhn(digits), bool(mail), "." in domain, near_left, near_right)
    before = _WORD_BEFORE.search(text, max(0, start - 24), start)
    word = [_WORDS + zlib.crc32(before.group(1).lower().encode()) % (_CONSTANT - _WORDS)] if before else []
    return [min(long, 20), *(_SIGNS + i for i, s in enumerate(signs) if s), *word, _CONSTANT]


def _likeness(token: str) -> str | None:
    """Equal for tokens that may name the same thing: the last seven digits, or the mailbox without the end of its domain."""
    if "@" in token:
        mailbox, _, domain = token.lower().partition("@")
        return f"{mailbox}@{domain.partition('.')[0]}"
    digits = _digits(token)
    return digits[-7:] if len(digits) >= 3 else None


class Tokens:
    """Tokens of several texts, their features, and which tokens share potentials."""

    def __init__(self) -> None:
        self.text, self.start, self.end = [], [], []
        self.active, self.size = [], []
        self.left, self.touching, self.like = [], [], []

    def add(self, number: int, text: str) -> int:
        """Take in the tokens of a text and return how many there are."""
        found = [m.span() for m in _TOKEN.finditer(text)]
        base, last = len(self.text), {}
        for i, (start, end) in enumerate(found):
            near_left = i > 0 and start - found[i - 1][1] == 1 and text[start - 1] in " -"
            near_right = i + 1 < len(found) and found[i + 1][0] - end == 1 and text[end] in " -"
            token = text[start:end]
            features = _features(text, start, token, near_left, near_right)
            self.text.append(number), self.start.append(start), self.end.append(end)
            self.active.extend(features), self.size.append(len(features))
            self.left.append(base + i - 1 if i else -1), self.touching.append(near_left)
            key = _likeness(token)
            self.like.append(last.get(key, -1) if key else -1)
            last[key] = base + i
        return len(found)


def _pairs(tokens: Tokens) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """(earlier, later, table) of tokens that share potentials: touching, apart, and alike."""
    left, touching, like = np.array(tokens.left, np.int64), np.array(tokens.touching, bool), np.array(tokens.like, np.int64)
    chosen = (np.flatnonzero((left >= 0) & touching), np.flatnonzero((left >= 0) & ~touching), np.flatnonzero(like >= 0))
    return [(before[at], at, table) for table, (before, at) in enumerate(zip((left, left, like), chosen))]


def _forbidden() -> np.ndarray:
    """Very low potentials where a further token doesn't follow its own kind, or begins after a gap."""
    out = np.zeros((3, _LABELS, _LABELS))
    for b in np.flatnonzero(_FURTHER):
        out[0, _KIND_OF != _KIND_OF[b], b] = -30
        out[1, :, b] = -30
    return out


class _Messages:
    """Messages between the tokens that share potentials, both ways.

    In each list of pairs a token comes first at most once and second at most once.
    """

    def __init__(self, pairs: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
        self.pairs = pairs
        self.forward = [np.zeros((len(b), _LABELS)) for _, b, _ in pairs]
        self.backward = [np.zeros((len(a), _LABELS)) for a, _, _ in pairs]

    def totals(self, own: np.ndarray) -> np.ndarray:
        total = own.copy()
        for (a, b, _), to_b, to_a in zip(self.pairs, self.forward, self.backward):
            total[b] += to_b
            total[a] += to_a
        return total

    def pass_on(self, own: np.ndarray, tables: np.ndarray) -> None:
        """One round; messages move half of the way, which lets loops settle."""
        total = self.totals(own)
        for i, (a, b, table) in enumerate(self.pairs):
            to_b = _log_sum(total[a] - self.backward[i], tables[table])
            to_a = _log_sum(total[b] - self.forward[i], tables[table].T)
            self.forward[i], self.backward[i] = (self.forward[i] + to_b) / 2, (self.backward[i] + to_a) / 2

    def pair_beliefs(self, i: int, total: np.ndarray, tables: np.ndarray) -> np.ndarray:
        a, b, table = self.pairs[i]
        both = _probabilities(total[a] - self.backward[i])[:, :, None] * np.exp(tables[table]) * _probabilities(total[b] - self.forward[i])[:, None, :]
        return both / both.sum((1, 2), keepdims=True)


def _probabilities(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _log_sum(scores: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log of the sum over the sender's labels, shifted so that the largest is 0."""
    out = np.log(_probabilities(scores) @ np.exp(table) + 1e-30)
    return out - out.max(1, keepdims=True)


@dataclass
class SkipChain:
    """Weights of token features, and of the labels of two tokens that touch, follow or resemble each other."""

    unary: np.ndarray
    pairs: np.ndarray

    def scores(self, tokens: Tokens) -> np.ndarray:
        at = np.concatenate(([0], np.cumsum(tokens.size)[:-1])).astype(np.int64)
        scores = np.add.reduceat(self.unary[np.array(tokens.active)], at)
        alone = np.array(tokens.left) < 0
        scores[np.ix_(alone, _FURTHER)] -= 30  # a text can't begin with a further token
        return scores

    def beliefs(self, tokens: Tokens) -> np.ndarray:
        """Probability of each label for each token, by loopy sum-product message passing."""
        if not tokens.text:
            return np.zeros((0, _LABELS))
        own, messages = self.scores(tokens), _Messages(_pairs(tokens))
        for _ in range(ROUNDS):
            messages.pass_on(own, self.pairs + _forbidden())
        return _probabilities(messages.totals(own))


def _train(tokens: Tokens, labels: np.ndarray, steps: int = 150) -> SkipChain:
    """Raise the likelihood of the labels, with beliefs from message passing as the model's expectation.

    Messages carry over from step to step.  A label of -1 is unknown and teaches nothing.
    """
    model = SkipChain(np.zeros((_FEATURES, _LABELS)), np.zeros((3, _LABELS, _LABELS)))
    known = labels >= 0
    if not known.any():
        model.unary[_CONSTANT, 0] = 10.0
        return model
    x = np.zeros((len(labels), _FEATURES), np.float32)
    x[np.repeat(np.arange(len(labels)), tokens.size), np.array(tokens.active)] = 1
    messages, forbidden, target = _Messages(_pairs(tokens)), _forbidden(), np.eye(_LABELS)[labels]
    taught = [np.flatnonzero(known[a] & known[b]) for a, b, _ in messages.pairs]
    weights, first, second = [model.unary, model.pairs], [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        own, tables = model.scores(tokens), model.pairs + forbidden
        for _ in range(2):
            messages.pass_on(own, tables)
        total = messages.totals(own)
        error = np.where(known[:, None], _probabilities(total) - target, 0)
        pair_slope = np.zeros_like(model.pairs)
        for i, (a, b, table) in enumerate(messages.pairs):
            at = taught[i]
            pair_slope[table] += messages.pair_beliefs(i, total, tables)[at].sum(0) - target[a[at]].T @ target[b[at]]
        for i, slope in enumerate((x.T @ error, pair_slope)):
            slope = slope / known.sum() + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] -= 0.1 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def _rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text as others might write it, with its spans.

    Phone numbers lack the country code, card numbers come in groups of four or twice in
    a row, and some plain numbers follow, each for a part of the texts.
    """
    choice = zlib.crc32(text.encode())
    out, found, at = "", [], 0
    for span in sorted(spans, key=lambda s: s.start):
        if span.start < at:
            continue
        out += text[at : span.start]
        same = text[span.start : span.end]
        forms = [same]
        if span.kind == "phone" and choice % 2:
            forms = [re.sub(r"^\+[0-9]+[ -]*", "", same)]
        elif span.kind == "card" and same.isdigit():
            forms = ([" ".join(re.findall("[0-9]{1,4}", same))], [same, same], forms)[choice % 3]
        for form in forms:
            found.append(Span(span.kind, len(out), len(out) + len(form)))
            out += f"{form} "
        out, at, choice = out[:-1], span.end, choice // 2 + 7
    numbers = [str(choice % 10**size) for size in (1, 2, 4, 5, 3, 4)]
    return f"{out}{text[at:]} of {' '.join(numbers[:2])} in {numbers[2]} and {' '.join(numbers[3:])}", found


def _labelled(texts: Iterable[str]) -> tuple[Tokens, np.ndarray]:
    """Tokens with the labels that the patterns give them, -1 where a pattern's match failed."""
    tokens, labels = Tokens(), []

    def label(text: str, passed: list[Span], failed: list[Span]) -> None:
        at = len(labels)
        labels.extend([0] * tokens.add(0, text))

        def inside(span: Span) -> list[int]:
            return [i for i in range(at, len(labels)) if tokens.start[i] < span.end and span.start < tokens.end[i]]

        for span in failed:
            places = inside(span)
            if len(places) > 1:  # it may hide a good one
                for i in places:
                    labels[i] = -1
        for span in passed:
            for order, i in enumerate(inside(span)):
                labels[i] = _FIRST[KINDS.index(span.kind)] + (order > 0 and span.kind in ("card", "phone"))

    for text in texts:
        passed, failed = pattern_spans(text)
        at = len(labels)
        label(text, passed, failed)
        if passed and -1 not in labels[at:]:
            label(*_rewritten(text, passed), [])
    return tokens, np.array(labels, np.int64)


def fit(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> SkipChain:
    """Fit on about ``sample_docs`` documents; only their numbers and addresses, with some words around, reach the driver."""
    total = docs.count()
    chosen = docs.select(F.col(text_col).cast("string").alias("text"))
    if total > sample_docs:
        chosen = chosen.sample(sample_docs / total, seed=11)
    found = chosen.where(F.col("text").rlike("[0-9@]")).mapInArrow(_excerpt_rows, "text string").toArrow()
    return _train(*_labelled(sorted(found["text"].to_pylist())))


def _excerpt_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first SAMPLE_TOKENS tokens of each text, with 24 characters on both sides."""
    for batch in chunks(batches):
        out = []
        for text in batch.column("text").to_pylist():
            parts, end = [], 0
            for number, m in enumerate(_TOKEN.finditer(text)):
                if number == SAMPLE_TOKENS:
                    break
                start = max(end, m.start() - 24)
                parts.append(("\n" if start > end else "") + text[start : m.end() + 24])
                end = m.end() + 24
            out.append("".join(parts))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["text"])


def _added(tokens: Tokens, beliefs: np.ndarray) -> dict[int, list[Span]]:
    """Spans that the model is sure of, by text."""
    best = beliefs.argmax(1) if len(beliefs) else np.zeros(0, np.int64)
    found: dict[int, list[Span]] = {}
    at = 0
    while at < len(best):
        end = at + 1
        if best[at] in _FIRST:
            while end < len(best) and _FURTHER[best[end]] and tokens.left[end] == end - 1 and tokens.touching[end] and _KIND_OF[best[end]] == _KIND_OF[best[at]]:
                end += 1
            if beliefs[np.arange(at, end), best[at:end]].min() >= LEAST_BELIEF:
                found.setdefault(tokens.text[at], []).append(Span(KINDS[_KIND_OF[best[at]]], tokens.start[at], tokens.end[end - 1]))
        at = end
    return found


def find_spans(texts: list[str], model: SkipChain) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the model adds beside them."""
    tokens, base = Tokens(), []
    for number, text in enumerate(texts):
        base.append(pattern_spans(text)[0])
        tokens.add(number, text)
    added = _added(tokens, model.beliefs(tokens))
    out = []
    for number, spans in enumerate(base):
        taken, free = sorted((s.start, s.end) for s in spans), []
        for span in added.get(number, []):
            at = np.searchsorted([e for _, e in taken], span.start, "right") if taken else 0
            if at >= len(taken) or taken[at][0] >= span.end:
                free.append(span)
        out.append((spans, free))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))


def _span_rows(model: SkipChain, names: list[str], text_col: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            texts = batch.column(text_col).cast(pa.large_string()).fill_null("")
            at = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
            out: list[list[dict]] = [[] for _ in range(len(batch))]
            for i, (spans, added) in zip(at, find_spans(texts.take(pa.array(at)).to_pylist(), model)):
                both = [(KINDS.index(s.kind), s.start, s.end, True) for s in spans] + [(KINDS.index(s.kind), s.start, s.end, False) for s in added]
                out[i] = [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for k, s, e, p in sorted(both)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, _SPANS)], [*names, "spans"])

    return rows


def find_personal_data(docs: DataFrame, model: SkipChain, text_col: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end (in code points, end exclusive) and whether a pattern found it, by kind and start.

    Kinds come in the order of ``KINDS``.  Null and empty texts have no spans.  A column
    named ``spans`` is replaced; all others stay.
    """
    docs = docs.drop("spans")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_span_rows(model, docs.columns, text_col), f"{schema}, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
