"""Personal data in texts, found by labellers that vote.

Patterns propose spans: addresses, card and phone numbers, names.  Nobody has
labelled any, so several weak labellers vote on each span: its form, check
digits, lists of known prefixes and names, the words before it and the
characters around it.  Expectation-maximisation over the votes estimates how
reliable each labeller is and how likely each pattern of votes means personal
data.  A logistic regression learns from those likelihoods and from the shape
of the spans, and decides about every span that no plain rule covers.

Extraction and scoring are SQL expressions on single rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.storage import stored

# Repeated groups are possessive: Java's matcher would recurse for each repetition otherwise.
_PART = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_PART})|\G){_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Narrower forms, for numbers that run into a neighbour.
_NEAT_CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7})(?![0-9])"
_NEAT_PHONE = r"\+(?:1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[2-9][0-9]{0,2}[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){2})(?![0-9])"
# Addresses spelt out to escape collectors.
_SPELT_EMAIL = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|\{at\}) ?[A-Za-z0-9-]{1,63}"
                r"(?: ?(?:\(dot\)|\[dot\]|\{dot\}|\.) ?[A-Za-z0-9-]{1,63}){1,4}")
_IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

# Common first names, forms of address and countries' bank codes.
_FIRST_NAMES = ("Alexander Ana Andrea Anna Antonio Carlos Catherine Christian Claire Daniel David Elizabeth Emily Emma François "
                "Hans James Jean Jennifer John José Juan Julia Karl Klaus Laura Lucas Luis Maria María Marie Martin Mary Michael "
                "Miguel Mohammed Nicolas Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susanne Thomas William").split()
_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señor|Señora|Madame|Monsieur)\.?"
_BANKS = "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
_NAME = rf"(?<!\p{{L}})(?:{_TITLES} \p{{Lu}}\p{{Ll}}{{1,20}}|(?:{'|'.join(_FIRST_NAMES)}) \p{{Lu}}\p{{Ll}}{{2,20}})(?:-\p{{Lu}}\p{{Ll}}{{1,20}})?(?!\p{{L}})"

_ABOUT_PEOPLE = (r"(?i)(?:mail|contact|phone|tel|mobile|mobil|call|fax|card|visa|account|konto|iban|login|client|customer|kunde|name|"
                 r"from|host|visitor|write to|sign(?:ed)?)[^\p{L}]{0,3}(?:\p{L}{1,8}[^\p{L}]{1,3})?$")
_ABOUT_THINGS = r"(?i)(?:version|release|build|order|invoice|serial|isbn|sha\d*|md5|commit|section|chapter|item|example|sample|id|no)[^\p{L}]{0,3}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the check digit of a number fits: from the right, every second
    digit counts twice, less nine if that has two digits."""
    back = F.reverse(_digits(text))
    doubled = F.translate(F.regexp_replace(back, ".(.?)", "$1"), "0123456789", "0246813579")
    total = F.aggregate(F.split(F.concat(F.regexp_replace(back, "(.).?", "$1"), doubled), ""), F.lit(0),
                        lambda sum_, digit: sum_ + F.coalesce(digit.try_cast("int"), F.lit(0)))
    return total % 10 == 0


def _has_digits(low: int, high: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``plain`` matches that pass ``valid`` are
    always reported, ``wide`` ones are candidates.  ``marker`` stands in every
    text that can have a match.  ``form`` and ``known`` are patterns for the
    labellers; ``checked`` verifies check digits."""

    name: str
    marker: str
    plain: str | None = None
    valid: Callable[[Column], Column] | None = None
    wide: str | None = None
    form: str = "."
    known: str = "."
    checked: Callable[[Column], Column] | None = None


KINDS = [
    Kind("email", r"@|(?i)[({\[]at", _EMAIL, None, _SPELT_EMAIL, r"^[A-Za-z0-9]", r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at)$"),
    Kind("ip", r"[0-9]\.[0-9]", _IP, lambda text: text.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), None,
         r"^(?!0)[0-9.]+$", r"^(?!0\.|10\.|127\.|192\.168\.|255\.)"),
    Kind("card", "[0-9](?:[ -]?[0-9]){12}", _CARD, lambda text: _has_digits(13, 19)(text) & _luhn(text), _NEAT_CARD,
         r"^(?:[0-9]+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]+)$", "^(?:4|5[1-5]|2[2-7]|3[47]|6)", _luhn),
    Kind("phone", r"\+[0-9]", _PHONE, _has_digits(9, 15), _NEAT_PHONE,
         r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){1,4}$", r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", None, None, _IBAN, "^[A-Z]{2}[0-9]{2}", f"^(?:{'|'.join(_BANKS)})"),
    Kind("name", r"\p{Lu}\p{Ll}+\.? \p{Lu}", None, None, _NAME, rf"^{_TITLES} |-|\p{{L}}{{3,}}$", f"^(?:{'|'.join(_FIRST_NAMES)}) "),
]
_VOTES = ["form", "check", "known", "words", "edges"]
_BLOCK = 128


def _running(sizes: Column) -> Column:
    """0 and the running totals of an array of ints.  Appending to an array
    copies it, so totals are made in blocks."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")), lambda b: F.slice(sizes, b * _BLOCK + 1, _BLOCK))
    grow = lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
    return F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
        done, F.slice(F.aggregate(block, F.array(F.element_at(done, -1)), grow), 2, _BLOCK)))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point positions and
    up to 40 characters on either side."""
    pieces = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    # A lambda binds the arrays once instead of repeating the search at every use.
    located = F.transform(F.array(pieces), lambda p: F.struct(p["gaps"].alias("gaps"), p["found"].alias("found"), _running(F.transform(
        F.arrays_zip(p["gaps"].alias("gap"), p["found"].alias("hit")), lambda z: F.length(z["gap"]) + F.coalesce(F.length(z["hit"]), F.lit(0)))).alias("ends")))
    return F.flatten(F.transform(located, lambda p: F.transform(p["found"], lambda hit, i: F.struct(
        (F.get(p["ends"], i + 1) - F.length(hit)).alias("start"), F.get(p["ends"], i + 1).alias("end"), hit.alias("text"),
        F.right(F.get(p["gaps"], i), F.lit(40)).alias("before"), F.left(F.get(p["gaps"], i + 1), F.lit(1)).alias("after")))))


def _vote(for_: Column, against: Column) -> Column:
    """1 for, 2 against, 0 without an opinion."""
    return F.when(for_, 1).when(against, 2).otherwise(0)


def _judged(kind: Kind, m: Column, plain: bool) -> Column:
    """A span with the votes on it; its text is not kept."""
    text, before = m["text"], m["before"]
    votes = {
        "form": _vote(text.rlike(kind.form), ~text.rlike(kind.form)),
        "check": _vote(kind.checked(text), ~kind.checked(text)) if kind.checked else F.lit(0),
        "known": _vote(text.rlike(kind.known), ~text.rlike(kind.known)),
        "words": _vote(before.rlike(_ABOUT_PEOPLE), before.rlike(_ABOUT_THINGS)),
        "edges": _vote(~before.rlike(r"[\p{L}0-9_/=-]$") & ~m["after"].rlike(r"[\p{L}0-9_/=-]"), before.rlike(r"[\p{L}0-9_=]$") | m["after"].rlike(r"[\p{L}0-9_=]")),
    }
    return F.struct(m["start"].alias("start"), F.lit(not plain).alias("wide"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
                    *[votes[v].alias(v) for v in _VOTES], F.least(F.length(text), F.lit(40)).alias("length"),
                    F.least(F.length(_digits(text)), F.lit(20)).alias("digits"))


def _candidates(text: Column, kind: Kind) -> Column:
    found = []
    if kind.plain:
        plain = _matches(text, kind.plain)
        found.append(F.transform(F.filter(plain, lambda m: kind.valid(m["text"])) if kind.valid else plain, lambda m: _judged(kind, m, True)))
    if kind.wide:
        found.append(F.transform(_matches(text, kind.wide), lambda m: _judged(kind, m, False)))
    spans = F.array_sort(F.concat(*found))
    # A plain span holds at most one wide one, which follows it.
    alone = F.transform(F.array(spans), lambda s: F.filter(s, lambda m, i: ~m["wide"] | (i == 0) | (F.get(s, i - 1)["end"] <= m["start"])))
    return F.when(text.rlike(kind.marker), F.flatten(alone))


def propose_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``, the candidates with their votes by kind and
    position, for every row of ``docs(doc_id, text)``."""
    none = F.array().cast("array<struct<start int, wide boolean, end int, kind string, " +
                          ", ".join(f"{v} int" for v in _VOTES) + ", length int, digits int>>")
    return docs.select("doc_id", F.concat(*[F.coalesce(_candidates(F.col("text"), k), none) for k in KINDS]).alias("spans"))


def estimate_reliability(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """How likely each (kind, votes) means personal data, by expectation-
    maximisation over how often each pattern of votes occurs.

    Starts from the majority of votes.  Each round estimates from the current
    likelihoods how often every labeller votes each way on true and on false
    spans, and how many spans of each kind are true; then the likelihoods from
    those."""
    belief = {}
    for kind, votes, _ in patterns:
        yes, no = votes.count(1), votes.count(2)
        belief[kind, votes] = (yes + 1) / (yes + no + 2)
    for _ in range(rounds):
        said = {}  # (truth, labeller, vote) -> spans, each vote seen once beforehand
        share = {}
        for kind, votes, n in patterns:
            p = belief[kind, votes]
            true, all_ = share.get(kind, (1.0, 2.0))
            share[kind] = true + n * p, all_ + n
            for i, vote in enumerate(votes):
                said[1, i, vote] = said.get((1, i, vote), 1.0) + n * p
                said[0, i, vote] = said.get((0, i, vote), 1.0) + n * (1 - p)
        total = {(t, i): sum(said.get((t, i, v), 1.0) for v in (0, 1, 2)) for t in (0, 1) for i in range(len(_VOTES))}
        for kind, votes, _ in patterns:
            true, all_ = share[kind]
            odds = math.log(true / (all_ - true))
            for i, vote in enumerate(votes):
                odds += math.log(said[1, i, vote] / total[1, i]) - math.log(said[0, i, vote] / total[0, i])
            belief[kind, votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def _features(span: Callable[[str], Column]) -> list[Column]:
    number = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return [*[number(span(v) == vote) for v in _VOTES for vote in (1, 2)], *[number(span("kind") == k.name) for k in KINDS],
            span("length") / 40, span("digits") / 20]


def train_classifier(proposed: DataFrame) -> tuple[list[float], float] | None:
    """Weights and intercept of the final classifier, learned from the spans
    of :func:`propose_spans`; None without any.

    Every span counts, but only by its kind, votes, length and digits, so the
    training rows are few for any number of spans."""
    shapes = stored(proposed.select(F.explode("spans").alias("s")).select("s.*")
                    .groupBy("kind", *_VOTES, "length", "digits").agg(F.count("*").alias("n")), "span-shapes")
    votes = shapes.groupBy("kind", *_VOTES).agg(F.sum("n").alias("n")).collect()  # at most kinds x 3 ** labellers
    if not votes:
        return None
    belief = estimate_reliability([(r["kind"], tuple(r[v] for v in _VOTES), r["n"]) for r in votes])
    known = proposed.sparkSession.createDataFrame([(k, *v, min(max(p, 0.001), 0.999)) for (k, v), p in belief.items()],
                                                  "kind string, " + ", ".join(f"{v} int" for v in _VOTES) + ", p double")
    rows = shapes.join(F.broadcast(known), ["kind", *_VOTES]).select(
        array_to_vector(F.array(*_features(F.col))).alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))).alias("y"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(rows.select("features", "y.*"))
    return list(model.coefficients), model.intercept


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end, plain, score) by
    kind and position, for every row of ``docs(doc_id, text)``.

    Positions count code points, the end is exclusive.  ``plain`` spans match
    the rule of their kind (addresses, card numbers that pass their check
    digit, international phone numbers) and are always reported, others from a
    score of ``threshold`` on.  Whole texts are read.

    Null and empty texts have no spans; repeated rows and null ids stay, and
    other columns are ignored.  An empty table gives an empty result."""
    proposed = stored(propose_spans(docs), "proposed-spans")
    weights, intercept = train_classifier(proposed) or ([], 0.0)
    score = lambda s: 1 / (1 + F.exp(-sum((f * w for f, w in zip(_features(lambda c: s[c]), weights)), F.lit(intercept))))
    scored = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                     (~s["wide"]).alias("plain"), score(s).alias("score")))
    return proposed.select("doc_id", F.filter(scored, lambda s: s["plain"] | (s["score"] >= threshold)).alias("spans"))
