"""The prefix trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from seatflow.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, length int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, ids=()):
    paths = {c: [] for c in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for c, turn, role, text, *_ in sorted((r for r in rows if r[0] is not None),
                                          key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths[c].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, path in paths.items():
        ends[tuple(path)].append(c)
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


def built(spark, rows, ids=None):
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.build_trie(
        spark.createDataFrame(rows, SCHEMA).repartition(3), ids).select(COLUMNS).collect()), key=str)


def rows_of(paths):
    return [(c, k, role, text, "x", 1) for c, path in paths.items() for k, (role, text) in enumerate(path)]


def test_nodes_equal_a_trie_built_turn_by_turn(spark):
    """Made-up talks of up to 30 turns, from few phrases, so that many begin alike."""
    pick = random.Random(5)
    said = [("user", "hej"), ("user", "łódź"), ("assistant", "ok"), ("assistant", "")]
    paths = {}
    for c in range(0, 300, 3):
        start = paths[pick.choice(list(paths))] if paths and pick.random() < 0.7 else []
        paths[c] = start[:pick.randrange(31)] + [pick.choice(said) for _ in range(pick.choice([0, 1, 2, 9]))]
    paths = {c: p for c, p in paths.items() if p}
    rows = rows_of(paths)
    assert built(spark, rows) == expected(rows)


def test_blocks_end_where_conversations_do(spark):
    path = [("user", str(k)) for k in range(2 * prefix_trie.WIDTH + 1)]
    rows = rows_of({n: path[:n] for n in (1, prefix_trie.WIDTH, prefix_trie.WIDTH + 1, 2 * prefix_trie.WIDTH, len(path))})
    assert built(spark, rows) == expected(rows)


def test_nulls_ties_repeated_rows_and_silent_conversations(spark):
    rows = [(1, None, "user", "a", "x", 1), (1, 0, None, None, "x", 1), (1, 0, "user", None, "x", 1), (1, 0, "user", None, "x", 1),
            (2, None, "user", "a", None, None), (2, 0, "", "", "x", 1), (None, 0, "user", "a", "x", 1), (-4, 0, "user", "b" * 100_000, "x", 1)]
    assert built(spark, rows, [1, 7, -9]) == expected(rows, [1, 7, -9])


def test_many_conversations_that_end_alike(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 7)
    rows = rows_of({c: [("user", "same")] for c in range(-30, 120)})
    assert built(spark, rows) == expected(rows)


def test_no_conversation_gives_no_node(spark):
    assert built(spark, []) == []
