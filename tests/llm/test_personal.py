"""Personal data found in texts.  All people, addresses and numbers here are
made up for the test."""

import re

import pytest

from parity.llm.personal import estimate_reliability, find_personal_data

_PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    return [(k, m.start(), m.end()) for k, p in _PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


TEXTS = [
    "mail jo.doe@mail.example.com, a@b@c.de or x@y.z_w@v.u; not a@b",
    "😀 10.0.0.256 then 1.2.3.4.5.6.7.8 and 001.002.003.004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12 34",
    "call +1 (212) 555-0100 or +44 20 7946 0958 or +1 (212) 555-0101 4111111111111111",
    "write to ann (at) example (dot) com", None, "", "1 " * 30_000 + "4111111111111111", "x" * 200_000 + " a@b.c" * 3000, "+" * 5000 + "+12345678901",
    "card 4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "card 411-111-111-111-111-1",
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id int, text string, spans string")
    return {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}


def test_plain_spans_equal_the_rules(found):
    for i, text in enumerate([*TEXTS, TEXTS[0]]):
        assert [(s["kind"], s["start"], s["end"]) for s in found[i] if s["plain"]] == _expected(text), i


def test_numbers_that_run_into_each_other_are_added(found):
    added = {TEXTS[3][s["start"]:s["end"]] for s in found[3] if not s["plain"]}
    assert {"+1 (212) 555-0101", "4111111111111111"} <= added


def test_reliability_follows_agreement():
    # Labellers 1 to 4 agree with each other, the fifth votes at random.
    patterns = [("card", (v, v, v, v, r), 100) for v in (1, 2) for r in (1, 2)] + [("card", (1, 1, 1, 2, 2), 5)]
    belief = estimate_reliability(patterns)
    assert min(belief["card", (1, 1, 1, 1, r)] for r in (1, 2)) > 0.99
    assert max(belief["card", (2, 2, 2, 2, r)] for r in (1, 2)) < 0.01


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
