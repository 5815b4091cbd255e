import random
import re

from parity.llm.licenses import NOTICES, PLAIN_NOTICES, _Search, _spaced_words, _with_seeds, find_notices


def plain_places(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), sorted((i, n.label) for n in PLAIN_NOTICES for w in [n.words.split()]
                              for i in range(len(words)) if words[i:i + len(w)] == w)


def found(spark, rows):
    got = find_notices(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, matches string")).collect()
    plain = {n.words for n in PLAIN_NOTICES}
    return [(r.doc_id, r.n_words, sorted((m.first_word, m.label) for m in r.matches if not m.edits and m.notice in plain)) for r in got], got


def test_exact_notices_equal_a_plain_search(spark, sf01):
    rows = [(1, "Released under the MIT License."), (2, None), (3, ""), (4, "CC-BY-NC cc by nc by nc, under\tthe mit\nlicense"),
            (5, "under the mit licenses"), (6, "Apache License, Version 2.0 " * 3000), (None, "xcc by nc"), (1, "cc by ncé"),
            (7, "Apache License Version 2")]
    rows += [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    got, _ = found(spark, rows)
    want = [(i, *plain_places(t)) for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_misspelt_notices_are_found_and_other_licences_are_not(spark):
    rows = [(1, "Relesed undr the MIT Licence now"), (2, "under the BSD license"), (3, "GNU Genral Public Lisense, version 3"),
            (4, "GNU General Public License version 2"), (5, "nothing to see under this tree")]
    _, got = found(spark, rows)
    assert {r.doc_id: sorted({m.label for m in r.matches}) for r in got} == {1: ["mit"], 2: [], 3: ["gpl-3"], 4: ["gpl-2"], 5: []}
    one = next(m for r in got if r.doc_id == 1 for m in r.matches)
    assert (one.first_word, one.last_word) == (1, 4) and 0 < one.edits <= 2
    assert find_notices(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0
    assert all(re.fullmatch("[a-z0-9 ]+", n.words) for n in NOTICES)


def test_only_words_that_tell_licences_apart_must_be_exact(spark):
    # Spellings made up for the test, with the labels they should get.
    rows = [("Permision is hereby granted, free of charge, to any person obtaining a copy", ["mit"]),
            ("Creative Commons Attribution Non-Commercial", ["cc-by-nc"]), ("Creative Commons Attribution Share-Alike", ["cc-by-sa"]),
            ("Redistribution and use in source and binery form, with or without modification", ["bsd"]),
            ("Mozila Public License, version 2.0", ["mpl-2"]), ("Mozilla Public License, version 1.1", []),
            ("Creative Commons Attribution NoDerivatives", []), ("under the MPL license", []), ("Apache License, version 1", []),
            ("GNU Lesser General Public License version 3", ["lgpl-3"]), ("GNU Affero General Public License version 3", ["agpl-3"]),
            ("GNU Lesser General Public License, version 2.1", ["lgpl-2.1"]), ("Eclipse Public License - v 2.0", ["epl-2"]),
            ("Eclipse Public License version 2.0", ["epl-2"]), ("Eclipse Public License version 1.0", []),
            ("Creative Commons Attribution 4.0 International", ["cc-by"]), ("CC0 1.0 Universal", ["cc0"]),
            ("Creative Commons Attribution-ShareAlike 4.0 International", ["cc-by-sa"]),
            ("This is free and unencumbred software released into the public domain.", ["unlicense"]),
            ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted, provided that the above copyright notice and this permission notice appear in all copies.", []),
            ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED \"AS IS\"", []), ("SPDX-License-Identifier: 0BSD", ["0bsd"]),
            ("// SPDX-License-Identifier: GPL-2.0-only", ["gpl-2"]), ("# SPDX-License-Identifier: LGPL-3.0-or-later", ["lgpl-3"]),
            ("SPDX-License-Identifier: BSD-3-Clause", ["bsd"]), ("SPDX-License-Identifer: MIT", ["mit"]),
            ("SPDX-License-Identifier: Zlib", [])]
    got = find_notices(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")).collect()
    assert {rows[r.doc_id][0]: sorted({m.label for m in r.matches}) for r in got} == dict(rows)


def test_misspelt_notices_are_only_matched_where_they_can_lie():
    rng = random.Random(3)
    for search in [_Search(n, 10) for n in NOTICES]:
        for _ in range(50):
            text = list(f" {search.notice.words} ")
            for _ in range(search.edits):  # misspellings made up for the test
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = rng.choice(["", "e", " "])
            assert search.may_lie_in("".join(text).encode())
    search = next(_Search(n, 10) for n in NOTICES if n.label == "unlicense")
    search.fuzzy = None  # not to be used: the text shares a seed with the notice, but little else
    text = b" the figures are released each spring by the office "
    assert any(seed in text for seed, _ in search.seeds) and search.spans(text) == {}


def test_texts_with_seeds_are_told_from_the_others(spark, sf01):
    searches = [_Search(n, 10) for n in NOTICES]
    seeds = {seed for s in searches for seed, _ in s.seeds}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null").select("text").collect()
    texts = [b" ", "é under thé é license".encode(), *(b" x%sx " % seed for seed in seeds), *(r.text.lower().encode() for r in docs)]
    held = _with_seeds(texts, searches)
    assert held == [any(seed in t for seed in seeds) for t in texts] and not all(held)


def test_words_are_spaced_singly():
    for text, words in (("", b" "), (" \n\t ", b" "), ("MIT", b" mit "), ("  Under,  the--MIT\r\n\r\n\r\n(Licence)é! ", " under the mit licence é ".encode())):
        assert _spaced_words(text.encode()) == words
    assert _spaced_words(b"a" + b" " * 100_001 + b"b") == b" a b "
