"""Shared beginnings of conversations against plain Python (turns made up for
the test)."""

import hashlib
import random
from collections import defaultdict

import pytest

from parity.llm.trie import centroid_splits, conversation_trie, subtree_totals

_SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _plain(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(conv)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out[members[node][0], len(node)] = (members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), leaves[node], saved[node], digest)
    return out


@pytest.mark.parametrize("piece", [1 << 18, 15])
def test_nodes_equal_plain_python(spark, piece):
    random.seed(5)
    rows, conversations = [], defaultdict(tuple)
    for conv in range(60):
        # A third of the conversations are copies of one long conversation.
        length = 12 if conv % 3 == 0 else random.randint(1, 5)
        for turn in range(length):
            text = f"turn {turn}" if conv % 3 == 0 else random.choice(["hi", "hi there", "", None])
            role = random.choice(["user", None]) if conv % 3 else "user"
            rows.append((conv, turn or None, role, text, "clash"))
            conversations[conv] += ((role or "", text or ""),)
    conversations[99] = ()  # has no turns
    rows.append((None, 1, "user", "no conversation", "clash"))
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, _SCHEMA)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = {(r[0], r[1]): tuple(r)[2:] for r in conversation_trie(turns, members, piece).collect()}
    assert got == _plain(conversations)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], _SCHEMA)).collect() == []


def test_centroids_of_a_long_chain_with_branches():
    random.seed(2)
    n = 3000
    parent = [-1] + [v - 1 if v < n // 2 else random.randrange(v) for v in range(1, n)]
    values = [random.randrange(9) for _ in range(n)]
    want = list(values)
    for v in range(n - 1, 0, -1):
        want[parent[v]] += want[v]
    assert subtree_totals(parent, centroid_splits(parent), values) == want
