"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to names such as "password", cloud access keys
and long hexadecimal strings. The random field adds secrets of other forms. It
tags the tokens around long tokens, names such as "pwd:" and addresses with a
login as begin, inside or outside of a secret, from the token's shape, the
neighbouring words and features of the whole file, and Viterbi decoding gives the
best tags. It is trained on a bounded sample, whose tags come from the patterns.
Each secret is also shown in other spellings and in forms that no pattern knows,
beside the same forms with an ordinary word, which is no secret.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

#: Documents that the random field is trained on, and windows taken from each.
TRAINING_ROWS, TRAINING_WINDOWS = 10_000, 20
#: Tokens that a training window has at most; texts are tagged in whole windows.
TRAINING_TOKENS = 64
#: Ways to write a secret that the patterns miss; the tagger learns from them.
FORMS = ("pwd: {short}", "pwd={short}", "credentials = {short}", "auth={short}", "https://admin:{short}@example.org/",
         "mysql://root:{short}@db:3306/shop", "auth key {letters}", "private key: {letters}")
#: Long tokens that are no secrets; the tagger learns these too.
ORDINARY = ("https://example.org/{word}/2024/{word}", "{word}{word}{word}", "{word}-2024-{word}", "{word}_{word}_{word}.txt")
#: Characters read before and after a long token.
BEFORE, AFTER = 48, 24
OUTSIDE, BEGIN, INSIDE = range(3)

_LOOK = re.compile(r"""(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}
    | (?i:pass|pwd|secret|token|key|auth|cred|private)[A-Za-z_]*["']?\x20?[:=]
    | ://[^\s/:@]{1,64}:[^\s/@]{1,64}@""", re.VERBOSE)
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+|[^\sA-Za-z0-9]")
_DIGIT = re.compile(r"[0-9]")
_CUES = re.compile(r"pass|secret|token|key|auth|cred|pwd|private", re.IGNORECASE)
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every pattern match, by start and then by kind."""
    found: list[Span] = []
    low = text.lower()
    if "passw" in low or "secret" in low or "token" in low or "api" in low:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _shape(token: str) -> tuple[str, ...]:
    """What a token looks like, apart from the word itself."""
    n, digits = len(token), sum(c.isdigit() for c in token)
    if n == 1 and not token.isalnum():
        return (f"mark {token if token in '=:,;@.|#' else 'quote' if token in chr(34) + chr(39) + '`' else 'other'}",)
    kinds = len(set(token)) / n
    case = ("upper" if token.isupper() else "lower" if token.islower() else "mixed") if digits < n else "digits"
    return (f"length {min(int(math.log2(n)), 7)}", f"digits {math.ceil(4 * digits / n)}", case,
            "hex" if re.fullmatch("[0-9a-f]+", token) else "not hex", f"variety {int(4 * kinds)}",
            f"long {n >= 16}, digits {digits > 2}, letters {digits < n}")


def _file(text: str) -> tuple[str, ...]:
    """Features of the whole file: how long its lines are, how often it assigns."""
    lines = text.count("\n") + 1
    assigns = text.count("=") + text.count(":")
    return (f"file lines {min(int(math.log2(len(text) / lines + 1)), 10)}", f"file assigns {min(int(2 * assigns / lines), 4)}")


def _worth_a_look(found: str) -> bool:
    """Whether a match of _LOOK is more than a long ordinary word."""
    return len(found) >= 20 or found[-1] in ":=@" or bool(_DIGIT.search(found) or _CUES.search(found))


def _plain(token: str) -> bool:
    """Whether a token is too short for a secret, unless it mixes letters and digits."""
    return len(token) < 12 and not (len(token) >= 6 and _DIGIT.search(token) and not token.isdigit())


def windows(text: str, file: tuple[str, ...] | None = None) -> Iterator[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Token places and token features around every place where a secret may be;
    windows that touch are one. ``file`` has the features of the whole file where
    ``text`` is only a part of it."""
    areas: list[list[int]] = []
    for m in _LOOK.finditer(text):
        if not _worth_a_look(m[0]):
            continue
        first, last = max(0, m.start() - BEFORE), m.end() + AFTER
        if areas and first <= areas[-1][1]:
            areas[-1][1] = last
        else:
            areas.append([first, last])
    file = file or (_file(text) if areas else ())
    for first, last in areas:
        while first and text[first - 1].isalnum():
            first -= 1
        tokens = [m.span() for m in _TOKEN.finditer(text, first, min(last, len(text)))]
        words = [text[a:b] for a, b in tokens]
        shapes = [_shape(w) for w in words]
        cues = [bool(_CUES.search(w)) if len(w) < 40 else False for w in words]
        rows = []
        for i, shape in enumerate(shapes):
            plain = _plain(words[i])
            row = ["bias", *shape, f"plain {plain}", f"cue near {not plain and any(cues[max(0, i - 4):i])}"]
            row += [f"before {s}" for s in (shapes[i - 1][:1] if i else ("start",))]
            row += [f"after {s}" for s in (shapes[i + 1][:1] if i + 1 < len(shapes) else ("end",))]
            if not plain:
                name, _, value = words[i].partition("=")
                if value:
                    row += [f"named {bool(_CUES.search(name))}", f"named value plain {_plain(value)}"]
                row += [*file, *{f"word {w.lower()}" for w in words[max(0, i - 3):i] if w.isalpha() and len(w) < 12}]
            rows.append(row)
        yield tokens, rows


def _tags(tokens: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """Tags that mark the secret part (the last long token) of pattern matches."""
    tags, previous = [], None
    for a, b in tokens:
        inside = next((s for s in spans if s[1] <= a and b <= s[2] + 1 and b - a >= 6
                       and not (s[0] == "assign" and b < s[2] - 1)), None)
        tags.append(OUTSIDE if inside is None else INSIDE if inside == previous else BEGIN)
        previous = inside
    return tags


def _respelled(text: str, tokens: list[tuple[int, int]], tags: list[int]) -> str | None:
    """The window's text with its secrets in mixed-case letters and digits."""
    if BEGIN not in tags:
        return None
    first, out = tokens[0][0], list(text[tokens[0][0]:tokens[-1][1]])
    for (a, b), tag in zip(tokens, tags):
        if tag != OUTSIDE:
            other = base64.b64encode(hashlib.sha512(text[a:b].encode()).digest()).decode()
            other = re.sub("[+/=]", "x", other)[:b - a]
            out[a - first:a - first + len(other)] = other
    return "".join(out)


def _in_other_forms(text: str, span: Span) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Features and tags of a match's surroundings with one of FORMS in its place,
    once with a secret and once with an ordinary word."""
    _, start, end = span
    digest = hashlib.sha512(text[start:end].encode("utf-8", "replace")).digest()
    letters = "".join(chr((65 if b & 1 else 97) + (b >> 1) % 26) for b in digest)
    before, after = text[max(0, start - BEFORE):start], text[end:end + AFTER]
    forms, file = [FORMS[(digest[0] + k) % len(FORMS)] for k in (0, 3)], _file(text)
    short = f"{letters[:3]}{digest[1] % 10}{letters[3:5 + digest[2] % 4]}{digest[3] % 100}"
    word = next(iter(re.findall("[a-z]{6,11}", before + after)), "required")
    real, ordinary = {"short": short, "letters": letters[:24 + digest[4] % 16]}, {"short": word, "letters": word}
    shown = [(form.format(**secret), form.index("{"), tag) for form, (secret, tag) in product(forms, ((real, BEGIN), (ordinary, OUTSIDE)))]
    shown.append((ORDINARY[digest[5] % len(ORDINARY)].format(word=word), 0, OUTSIDE))
    for written, at, tag in shown:
        part = f"{before} {written} {after}"
        at += len(before) + 1
        for tokens, rows in windows(part, file):
            tags = _tags(tokens, pattern_spans(part))
            yield rows, [tag if a <= at < b else own for (a, b), own in zip(tokens, tags)]


@dataclass(frozen=True)
class SecretTagger:
    """Feature weights for each tag, and transitions between neighbouring tags."""
    weights: dict[str, tuple[float, float, float]]
    moves: tuple[tuple[float, float, float], ...]

    def decode(self, rows: list[list[str]]) -> list[int]:
        """The best tags of one window by Viterbi's algorithm."""
        best, back = None, []
        for row in rows:
            own = [0.0, 0.0, 0.0]
            for name in row:
                for k, w in enumerate(self.weights.get(name, (0.0, 0.0, 0.0))):
                    own[k] += w
            if best is None:
                best = [own[0], own[1], -1e9]
                continue
            steps = [max(range(3), key=lambda j: best[j] + self.moves[j][k]) for k in range(3)]
            best = [best[j] + self.moves[j][k] + own[k] for k, j in enumerate(steps)]
            back.append(steps)
        if best is None:
            return []
        tags = [max(range(3), key=lambda k: best[k])]
        for steps in reversed(back):
            tags.append(steps[tags[-1]])
        return tags[::-1]

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Tagged secrets that no known span touches."""
        found = []
        for tokens, rows in windows(text):
            start = None
            tags = self.decode(rows)
            for (a, b), tag, following in zip(tokens, tags, [*tags[1:], OUTSIDE]):
                if tag == BEGIN:
                    start = a
                if tag != OUTSIDE and following != INSIDE and start is not None:
                    if not any(s < b and start < e for _, s, e in known):
                        found.append(("tagged", start, b))
                    start = None
        return found


def fit_tagger(docs: DataFrame, rows: int = TRAINING_ROWS, steps: int = 150) -> SecretTagger | None:
    """Train on the texts of ``rows`` documents, chosen by a hash of doc_id.
    None if the patterns match nowhere in them."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                for k, (tokens, found) in enumerate(windows(text)):
                    if k == TRAINING_WINDOWS:
                        break
                    own = _tags(tokens, spans)
                    features.append(found[:TRAINING_TOKENS])
                    tags.append(own[:TRAINING_TOKENS])
                    other = _respelled(text, tokens, own)
                    for _, rows_ in windows(other, _file(text)) if other else ():
                        if len(rows_) == len(own):
                            features.append(rows_[:TRAINING_TOKENS])
                            tags.append(own[:TRAINING_TOKENS])
                for span in spans[:TRAINING_WINDOWS]:
                    for rows_, own in _in_other_forms(text, span):
                        features.append(rows_[:TRAINING_TOKENS])
                        tags.append(own[:TRAINING_TOKENS])
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.list_(pa.string()))), pa.array(tags, pa.list_(pa.int64()))],
                ["features", "tags"])

    sample = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text")
    got = sample.mapInArrow(examples, "features array<array<string>>, tags array<long>").collect()
    if not any(BEGIN in r.tags for r in got):
        return None
    return _train([r.features for r in got], [r.tags for r in got], steps)


def _train(sequences: list[list[list[str]]], tags: list[list[int]], steps: int) -> SecretTagger:
    """Maximum likelihood with a slight pull towards 0, by adaptive gradient steps."""
    names = sorted({f for s in sequences for row in s for f in row})
    index = {f: k for k, f in enumerate(names)}
    n, longest, wide = len(sequences), max(map(len, sequences)), max(len(r) for s in sequences for r in s)
    ids = np.full((n, longest, wide), len(names))
    gold, mask = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (s, t) in enumerate(zip(sequences, tags)):
        mask[i, :len(s)], gold[i, :len(s)] = True, t
        for j, row in enumerate(s):
            ids[i, j, :len(row)] = [index[f] for f in row]
    real = np.eye(3)[gold] * mask[..., None]
    pairs = np.einsum("ija,ijb->ab", real[:, :-1], real[:, 1:])
    w, m = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    w_sum, m_sum = np.full_like(w, 1e-6), np.full_like(m, 1e-6)
    flat = ids.ravel()

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for _ in range(steps):
        own = w[ids].sum(axis=2)
        ahead, behind = np.zeros((n, longest, 3)), np.zeros((n, longest, 3))
        ahead[:, 0] = own[:, 0]
        for j in range(1, longest):
            new = log_sum(ahead[:, j - 1, :, None] + m, 1) + own[:, j]
            ahead[:, j] = np.where(mask[:, j, None], new, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            new = log_sum(m + (own[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
            behind[:, j] = np.where(mask[:, j + 1, None], new, 0.0)
        total = log_sum(ahead[:, -1], 1)
        expected = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + m + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        g_m = pairs - (joint * mask[:, 1:, None, None]).sum(axis=(0, 1)) - 0.1 * m
        diff = (real - expected).reshape(-1, 3)
        g_w = np.column_stack([np.bincount(flat, np.repeat(diff[:, k], wide), len(names) + 1) for k in range(3)]) - 0.1 * w
        g_w[-1] = 0
        w_sum, m_sum = w_sum + g_w ** 2, m_sum + g_m ** 2
        w, m = w + 0.5 * g_w / np.sqrt(w_sum), m + 0.5 * g_m / np.sqrt(m_sum)
    m[OUTSIDE, INSIDE] = -1e6  # a secret begins before it goes on
    return SecretTagger({f: tuple(map(float, w[k])) for f, k in index.items()}, tuple(tuple(map(float, r)) for r in m))


def find_secrets(docs: DataFrame, tagger: SecretTagger | None) -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start,
    end) in code points, end exclusive, by start and then by kind. Pattern
    matches always stay; ``tagged`` spans are those the tagger adds. A null or
    empty text has none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            out = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = pattern_spans(text)
                if tagger:
                    spans = in_order(spans + tagger.spans(text, spans))
                out.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>"))
