"""The similarity join of texts against brute force over all pairs."""

import random
import re

import pytest

from seatflow.llm import jaccard_join

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu ra se ti vo".split() for b in "lan mor tis ver dun pek".split()]


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) for _ in range(n)]


def changed(words: list[str], seed: int, share: float) -> str:
    """Made-up near copies: some words replaced, some cut out."""
    pick = random.Random(seed)
    return " ".join(pick.choice([f"w{seed}x{k}", "", "again"]) if pick.random() < share else w for k, w in enumerate(words))


def expected(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    root = {k: k for k in sets}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k
    ids = [k for k in sorted(sets) if sets[k]]
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: (len(s), top(k)) for k, s in sets.items()}


def joined(spark, texts, size, percent):
    rows = [(k, t, 9, "z") for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, component string").repartition(3)
    found = jaccard_join.join_similar(docs, size, percent).collect()
    assert len(found) == len(texts)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


@pytest.fixture(scope="module")
def family():
    """One text in many versions that differ by little or a lot, next to others."""
    base = prose(1, 150)
    texts = {k: changed(base, k, 0.002 * (k % 30)) for k in range(140)}
    texts |= {200 + k: " ".join(prose(50 + k, 30)) for k in range(20)}
    texts |= {300: " ".join(base[:130]), 301: " ".join(base[20:]), 302: None, 303: "", 304: " \n\t", 305: "one two", 306: "ONE  two", 307: "ab " * 500,
              308: "ab " * 700, 309: " ".join(prose(99, 20_000)), 310: " ".join(prose(99, 19_990))}
    return texts


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 85), (2, 50)])
def test_components_equal_brute_force(spark, family, size, percent):
    assert joined(spark, family, size, percent) == expected(family, size, percent)


def test_forms_with_few_answers_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 4)
    pick = random.Random(3)
    texts = {k: " ".join(f"field {i} says {pick.choice('abcd')} here" for i in range(12)) for k in range(120)}
    texts |= {200 + k: texts[k].replace("field 3 says", "field 3 said") for k in range(0, 120, 3)}
    got = joined(spark, texts, 5, 80)
    assert got == expected(texts, 5, 80)
    assert len({c for _, c in got.values()}) > 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.join_similar(docs).collect() == []


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(prose(4, 40))
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (None, "other words"), (5, text + " end")], "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.join_similar(docs).collect()), key=str)
    assert got == sorted([(None, 36, 3), (3, 36, 3), (3, 36, 3), (None, 1, None), (5, 37, 3)], key=str)


def test_a_comparison_moves_only_texts_that_it_needs(spark, monkeypatch):
    texts = spark.range(2000).selectExpr("id", "concat('text ', id) AS text")
    moved = []
    marked = jaccard_join._marked
    monkeypatch.setattr(jaccard_join, "_marked", lambda *args: moved.append(marked(*args)) or moved[-1])
    pairs = spark.createDataFrame([(7, 3, False), (1999, 3, False)], "a long, b long, wide boolean")
    found = jaccard_join._compare(pairs, texts, 1, 30)
    assert {(r.a, r.b, r.linked) for r in found.collect()} == {(7, 3, True), (1999, 3, True)}
    for rows, needed in zip(moved, [{7, 1999}, {3}], strict=True):
        got = {r.id for r in rows.collect()}
        assert needed <= got and len(got) < 10
