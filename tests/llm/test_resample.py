"""Resampling against plain Python on rows made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from parity.llm.resample import resample, smallest_keys_end


def _features(text, longest, buckets):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(bytes(range(256)).lower()))
    return words, [zlib.crc32(b" ".join(words[i:i + n])) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(docs, target, percent, min_words, longest, buckets):
    own = [(i, *_features(t, longest, buckets)) for i, t in docs]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for x in target for b in _features(x, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, able = [], []
    for i, words, f in own:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        row = [i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        out.append(row)
        if len(words) >= min_words:
            able.append(row)
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_python(spark, longest):
    random.seed(longest)
    word = lambda: random.choice(["Alpha", "beta", "gamma-ray", "délta", "x1", "the", "THE"])
    docs = [(i, " ".join(word() for _ in range(random.randint(0, 12)))) for i in range(150)]
    docs += [(7, docs[7][1])] * 5 + [(None, "alpha beta gamma"), (200, None), (201, ""), (202, "beta " * 5000)]
    target = ["alpha beta", "gamma ray the alpha", None]
    got = resample(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight int").repartition(3),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=3, longest=longest, buckets=50)
    assert Counter(map(tuple, got.collect())) == _plain(docs, target, 30, 3, longest, 50)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []


def test_cutoff_with_many_equal_keys(spark):
    random.seed(1)
    keys = [(random.randrange(4), random.randrange(3)) for _ in range(500)] + [(2, 1)] * 300
    df = spark.createDataFrame(keys, "a long, b long").repartition(4)
    assert [smallest_keys_end(df, k) for k in (1, 333, 800)] == [sorted(keys)[k - 1] for k in (1, 333, 800)]
    assert smallest_keys_end(df, 0) is None and smallest_keys_end(df, 801) is None
