"""Token alignment against a search of all token pairs for overlapping bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seatflow.llm import token_alignment

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello world, it's fine.", "Zażółć gęślą jaźń 🎫🎫", "", None, "x", "  two  spaces \n\n and\ttabs ", "a ▁ piece sign", "<|endoftext|> <s> </s> <0x41>",
         "lone \u0000 zero", "Hello world, it's fine.", " " * 3000, "ab" * 4000, "日本語のテキスト", "é Å", "\r\n", "1234567890 3.14"]


def tokens(text):
    """Both token lists as (id, bytes), or none where they stand for other bytes."""
    bytewise, pieces = Tokenizer.from_file(BYTE_BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bytewise.encode_special_tokens = True
    letters = token_alignment._byte_of_letter()
    a = [(i, bytes(letters[c] for c in bytewise.id_to_token(i))) for i in bytewise.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
         for i in pieces.encode(text or "")]
    if not text or {b"".join(x for _, x in found) for found in (a, b)} != {b" " + text.encode()}:
        return [], []
    return a, b


def expected(texts):
    linked, groups = [], []
    for text in texts:
        a, b = tokens(text)
        spans = []
        for found in (a, b):
            ends = np.cumsum([len(x) for _, x in found]).tolist()
            spans.append([(i, e - len(x), e) for (i, x), e in zip(found, ends)])
        linked.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups.append([["," .join(str(i) for i, s, e in side if start < e <= cut) for side in spans] for start, cut in zip([0] + cuts, cuts)])
    count = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(len(tokens(t)[0]), len(tokens(t)[1]), len(g), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join("|".join(x) for x in g).encode()).hexdigest() if g else "") for t, g, links in zip(texts, groups, linked)]


@pytest.mark.parametrize("most", [0, 2_000_000])
def test_links_equal_a_search_of_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "MOST_BROADCAST", most)
    texts = [t for t in TEXTS if t is None or len(t) < 2000]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(2)
    got = sorted(map(tuple, token_alignment.align_tokenizers(docs, BYTE_BPE, PIECES).collect()))
    assert got == [(k, *row) for k, row in enumerate(expected(texts))]


def test_ids_equal_those_of_the_tokenizer_library():
    found = Tokenizer.from_file(BYTE_BPE)
    found.encode_special_tokens = True
    pick = random.Random(1)
    texts = [t for t in TEXTS if t] + ["".join(chr(pick.choice([32, 10, 39, 65, 105, 48, 0x3A9, 0x301, 0x4E00, 0x1F600, 0xA0])) for _ in range(200)) for _ in range(200)]
    got = token_alignment.ByteTokenizer(BYTE_BPE).encode(texts)
    assert [x.tolist() for x in got] == [found.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_galloping_finds_every_end():
    pick = np.random.default_rng(2)
    for n, m in ((1, 1), (1, 5000), (40, 5000), (5000, 5000)):
        longer, shorter = (np.unique(np.append(pick.integers(1, 20_000, k), 20_000)) for k in (m, n))
        assert token_alignment.find_ends(longer, shorter).tolist() == np.searchsorted(longer, shorter).tolist()


def test_repeated_and_empty_rows(spark):
    schema = "doc_id long, text string"
    assert token_alignment.align_tokenizers(spark.createDataFrame([], schema), BYTE_BPE, PIECES).collect() == []
    rows = token_alignment.align_tokenizers(spark.createDataFrame([(1, "one two")] * 2 + [(None, "one two")], schema), BYTE_BPE, PIECES).collect()
    assert len(rows) == 3 and len({r.count_sum for r in rows}) == 1 and rows[0].count_sum == 3 * rows[0].n_links
