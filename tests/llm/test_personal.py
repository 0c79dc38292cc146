"""Personal data: patterns against plain regular expressions, and what the model adds. All texts and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Spans by the patterns as one would write them without care for long runs."""
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            doubled = [sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))]
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".") if kind == "ip"),
                "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    parts = ["a@b.c", "@", ".", "_", "-", " ", "+1", "(74)", "12.3", "255", ".1", "4111111111111111", "4111 1111-1111 1111", "x", "é", "\n", "0", "5", "10.0.0.1", "+49 30 1234567"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert [tuple(s) for s in personal.pattern_spans(text)[0]] == plain_spans(text), text


@pytest.mark.parametrize("run", ["a", "1", "1.", "+", "@", "+1 ", "1 ", "a@"])
def test_long_runs_take_linear_time(run):
    personal.pattern_spans(run * 200_000)
    personal.Tokens().add(0, run * 20_000)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)

    def card():
        digits = "4" + "".join(rng.choices("0123456789", k=14))
        return next(digits + d for d in "0123456789" if personal._luhn(digits + d))

    def item():
        return rng.choice([
            lambda: f"mail{rng.randrange(99)}@host{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            card, lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"])()

    rows = [(f"{rng.choice(['the', 'of', 'call', 'to'])} {item()} and then {item()} was said",) for _ in range(800)]
    return personal.fit(spark.createDataFrame(rows + [(None,), ("",), ("no numbers",)], "text string"))


@pytest.mark.parametrize("text,added", [
    ("call +1 (743) 555-3824 or later (743) 555-3824 please", [("phone", "(743) 555-3824")]),
    ("cards 4465758382889437 4465758382889437 here", [("card", "4465758382889437")] * 2),
    ("in 1999 about 2000 people", []),
    ("mail a.b@host.example.com at once", []),
])
def test_model_adds_what_patterns_miss(model, text, added):
    assert [(s.kind, text[s.start : s.end]) for s in personal.find_spans([text], model)[0][1]] == added


def test_repeated_tokens_support_each_other(model):
    """A token's belief rises if an equal one elsewhere is recognised."""

    def belief(text):
        tokens = personal.Tokens()
        tokens.add(0, text)
        return model.beliefs(tokens)[-1][5:].sum()

    assert belief("+1 (743) 555-3824 said of 5553824") > belief("+1 (743) 555-1111 said of 5553824")


def test_odd_rows_and_clashing_columns(spark, model):
    rows = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "é a@b.c", "x"), (3, "9" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = personal.find_personal_data(docs, model)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in got.collect()) == [
        (0, []), (1, []), (1, []), (2, [("email", 2, 7, True)]), (3, [])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal.find_personal_data(docs, personal.fit(docs)).collect() == []
