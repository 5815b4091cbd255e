"""Licence notices in texts, also misspelt ones.

A notice that may hold up to k edits is cut into k + 1 pieces; at least one
of them stands unchanged in every such occurrence.  These exact seeds are
cheap to find and say where a notice may lie.  Where enough of its short
parts stand there too, the regex library's bounded-error matching, which is
slow, decides and gives the span and its edits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.words import LETTERS, text_bytes, text_slices

_MATCH = "array<struct<label:string,notice:string,first_word:long,last_word:long,edits:int>>"


@dataclass(frozen=True)
class Notice:
    """A wording to look for: lower-case words with single spaces.  ``names``
    are the words that a few edits turn into those of another licence, such as
    version numbers; they must stand unchanged."""

    label: str
    words: str
    names: tuple[str, ...] = ()


# Short notices that name a licence without doubt when found exactly.
PLAIN_NOTICES = (
    Notice("mit", "under the mit license", ("mit",)),
    Notice("apache-2", "apache license version 2", ("2",)),
    Notice("cc-by-nc", "cc by nc", ("cc", "by", "nc")),
)
NOTICES = (
    *PLAIN_NOTICES,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "licensed under the apache license version 2 0", ("2",)),
    Notice("gpl-3", "gnu general public license version 3", ("3",)),
    Notice("gpl-2", "gnu general public license version 2", ("2",)),
    Notice("lgpl-3", "gnu lesser general public license version 3", ("lesser", "3")),
    Notice("mpl-2", "mozilla public license version 2 0", ("2",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by", "creative commons attribution 4 0 international", ("4",)),
    Notice("cc0", "cc0 1 0 universal", ("cc0",)),
    Notice("agpl-3", "gnu affero general public license version 3", ("affero", "3")),
    Notice("lgpl-2.1", "gnu lesser general public license version 2 1", ("lesser", "2", "1")),
    Notice("epl-2", "eclipse public license version 2 0", ("eclipse", "2")),
    Notice("epl-2", "eclipse public license 2 0", ("eclipse", "2")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    # SPDX-License-Identifier lines; the identifier itself must be exact.
    *(Notice(label, f"spdx license identifier {name}", tuple(name.split())) for label, name in (
        ("mit", "mit"), ("apache-2", "apache 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("agpl-3", "agpl 3 0"),
        ("lgpl-2.1", "lgpl 2 1"), ("lgpl-3", "lgpl 3 0"), ("mpl-2", "mpl 2 0"), ("epl-2", "epl 2 0"), ("bsd", "bsd 2 clause"),
        ("bsd", "bsd 3 clause"), ("isc", "isc"), ("0bsd", "0bsd"), ("unlicense", "unlicense"), ("cc0", "cc0 1 0"))),
)


class _Search:
    """One notice, ready to search."""

    def __init__(self, notice: Notice, letters_per_edit: int) -> None:
        self.notice = notice
        self.text = notice.words.encode()
        self.edits = len(self.text) // letters_per_edit
        cut = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [(self.text[a:b], a) for a, b in zip(cut, cut[1:])]
        self.names = [b" " + n.encode() + b" " for n in notice.names]
        whole = b" " + self.text + b" "
        self.parts = [whole[i:i + 3] for i in range(0, len(whole) - 2, 3)]
        self.fuzzy = regex.compile(b"(?b)(?: %s ){e<=%d}" % (regex.escape(self.text, special_only=True), self.edits))

    def may_lie_in(self, window: bytes) -> bool:
        """False if no misspelling of the notice can: each edit changes at
        most one of its parts, so all others must be in ``window``."""
        return sum(p in window for p in self.parts) >= len(self.parts) - self.edits

    def spans(self, text: bytes) -> dict[tuple[int, int], int]:
        """(start, end) -> edits of all occurrences in ``text``, whose words
        have single spaces between, before and after them."""
        found: dict[tuple[int, int], int] = {}
        size = len(self.text)
        done = set()
        for seed, offset in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                at = text.find(seed, at + 1)
                if start in done:
                    continue
                done.add(start)
                if start > 0 and text[start - 1:start + size + 1] == b" " + self.text + b" ":
                    found[start, start + size] = 0
                elif self.edits:
                    lo, hi = max(0, start - 1 - self.edits), start + size + 1 + self.edits
                    match = self.fuzzy.search(text, lo, hi) if self.may_lie_in(text[lo:hi]) else None
                    if match and all(n in b" " + match[0] + b" " for n in self.names):
                        a, b = match.span()
                        a, b = a + (text[a] == 0x20), b - (text[b - 1] == 0x20)
                        found.setdefault((a, b), sum(match.fuzzy_counts))
        exact = sorted(s for s, e in found.items() if not e)
        best: list[tuple[tuple[int, int], int]] = [(s, 0) for s in exact]
        for span, edits in sorted((x for x in found.items() if x[1]), key=lambda x: (x[1], x[0])):
            if not any(a < span[1] and span[0] < b for (a, b), _ in best):
                best.append((span, edits))
        return dict(best)


def _spaced_words(text: bytes) -> bytes:
    """The words of ``text`` with single spaces between, before and after
    them.  No list of words is made, which would take many times the memory."""
    text = b" " + text.translate(LETTERS) + b" "
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _matches(text: bytes, searches: list[_Search]) -> list[dict]:
    found = [(a, b, edits, s.notice) for s in searches for (a, b), edits in s.spans(text).items()]
    out, at, word = [], 1, 0
    for a, b, edits, notice in sorted(found, key=lambda x: x[:3]):
        word, at = word + text.count(b" ", at, a), a
        out.append({"label": notice.label, "notice": notice.words, "first_word": word,
                    "last_word": word + text.count(b" ", a, b), "edits": edits})
    return out


def _with_seeds(texts: list[bytes], searches: list[_Search]) -> list[bool]:
    """Whether each text holds a seed of any notice, which few texts do: one
    pass for all seeds instead of one for each."""
    seeds = {re.escape(seed) for s in searches for seed, _ in s.seeds}
    return pc.match_substring_regex(pa.array(texts, pa.large_binary()), b"|".join(sorted(seeds))).to_pylist()


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, letters_per_edit: int = 10) -> DataFrame:
    """Licence notices in every text of ``docs(doc_id, text)``.

    Words are runs of ASCII letters and digits and non-ASCII characters,
    lower-cased in ASCII.  One edit (letter added, lost or changed) is allowed
    for every ``letters_per_edit`` letters of a notice.  Returns doc_id,
    n_words and matches: label, notice, first and last word (from 0) and
    edits of each occurrence, in text order.  Occurrences without edits are
    all listed; misspelt ones only where they overlap no better one of the
    same notice.

    Null and empty texts have no words and no matches.  Repeated rows and
    null ids stay as they are, other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_Search(n, letters_per_edit) for n in notices]
        for batch in text_slices(batches):
            texts = [_spaced_words(t) for t in text_bytes(batch.column("text"))]
            sizes = [t.count(b" ") - 1 for t in texts]
            found = [_matches(t, searches) if n and held else [] for t, n, held in zip(texts, sizes, _with_seeds(texts, searches))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, match_type)],
                                  names=["doc_id", "n_words", "matches"])

    match_type = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                     ("last_word", pa.int64()), ("edits", pa.int32())]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, n_words long, matches {_MATCH}")
