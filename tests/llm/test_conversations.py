"""The tree of conversation beginnings against a brute-force version, on small made-up conversations."""

import collections
import hashlib
import random

import pytest

from meridian.llm import conversations

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _tree(rows, ids=()):
    """Nodes by comparing all beginnings."""
    turns = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members = collections.defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in own if paths[c] == node)
        out.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
                    sum(all(paths[c] == n for c in members[n]) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("range_turns", [1 << 20, 60])
def test_tree_matches_brute_force(spark, range_turns, monkeypatch):
    rng = random.Random(7)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 40])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["a", "a", "a", "é", None])))
    # Copies of one conversation, one that goes on after their end, repeated rows and numbers, and a missing id.
    rows += [(conv, turn, "user", "copy") for conv in range(100, 140) for turn in range(3)] + [(140, t, "user", "copy") for t in range(20)]
    rows += [(3, 0, "user", "a"), (3, 0, "user", "a"), (4, None, "user", "a"), (None, 1, "user", "a")]
    empty = [7, 200, 201]
    turns = spark.createDataFrame([r + ("clash", 1) for r in rows], "conv_id bigint, turn int, role string, text string, key string, range int")
    got = conversations.conversation_tree(turns, spark.createDataFrame([(i,) for i in empty], "conv_id bigint"), range_turns)
    assert collections.Counter(map(tuple, got.select(*COLUMNS).collect())) == collections.Counter(_tree(rows, empty))


def test_few_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "é")], "conv_id bigint, turn int, role string, text string")
    none = turns.limit(0)
    assert conversations.conversation_tree(none).count() == 0
    got = conversations.conversation_tree(none, turns.select("conv_id")).select(*COLUMNS).collect()
    assert list(map(tuple, got)) == _tree([], [1])
    assert sorted(map(tuple, conversations.conversation_tree(turns).select(*COLUMNS).collect())) == sorted(_tree([(1, 0, "user", "é")]), key=lambda r: r[:2])
