"""Personal data in texts: fixed patterns plus a skip-chain random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. People also write the same number without its prefix or an address
without its ending, and no pattern separates those from other numbers. The
random field does: it labels every token that holds a digit or an @ by its
shape and neighbours, and links tokens that repeat or resemble each other
anywhere in the document, so that one clear mention settles the unclear ones.
Loopy belief propagation spreads the labels along both kinds of link.

Weights are learned from what the patterns find, with copies written less
carefully added to the texts, so the field learns to do without the marks the
patterns rely on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.text import column_function, split_rows, text_array

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
Span = tuple[int, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[^ \t\n\v\f\r]*[0-9@][^ \t\n\v\f\r]*")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every well-formed item, leftmost first in each kind.

    An address is found from its @: the local part runs back as far as its
    characters allow, but not into the address before it, which is where a
    search from the left would have started too.
    """
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[last:m.start()]
            start = last + len(before.rstrip(_LOCAL))
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (n.lstrip("0") for n in m.group().split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


#: What is looked at in a token; each is 0 or 1.
FEATURES = ("constant", "has @", "@ inside", "dot after @", "3 or more dots", "letters", "hex letters",
            "quoted", "brackets", "plus", "dash", "1-2 digits", "3 digits", "4-5 digits", "6-9 digits",
            "10-12 digits", "13-19 digits", "20 or more digits", "digits only", "next has digits",
            "previous has digits")


def _features(token: str, digits: str) -> list[int]:
    at, n = token.find("@"), len(digits)
    letters = any(c.isalpha() for c in token)
    return [1, at >= 0, 0 < at < len(token) - 1, at >= 0 and "." in token[at:], token.count(".") >= 3,
            letters, letters and n > 3 and at < 0, '"' in token or "'" in token,
            "(" in token or ")" in token, "+" in token, "-" in token, 1 <= n <= 2, n == 3, 4 <= n <= 5,
            6 <= n <= 9, 10 <= n <= 12, 13 <= n <= 19, n >= 20, n == len(token), 0, 0]


@dataclass
class Graph:
    """Tokens of some texts, and links (from, to, type) with type 0 for
    neighbours and 1 for tokens that repeat or resemble each other."""
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    links: np.ndarray


def _likeness_keys(token: str, digits: str) -> list[str]:
    """Tokens that share a key are linked: the same characters, the same last
    four or more digits, or the same part before @."""
    keys = [token.casefold().strip(".,;:!?\"'()")]
    if len(digits) >= 4:
        keys.append(digits[-4:])
    if "@" in token:
        keys.append(token.casefold().partition("@")[0] + "@")
    return keys


def build_graph(texts: list[str]) -> Graph:
    """Every occurrence is linked to the one before it with the same key, so
    links grow with the tokens, however often one of them repeats."""
    row, start, end, features, links = [], [], [], [], []
    for r, text in enumerate(texts):
        seen: dict[str, int] = {}
        previous_end, first = -2, len(row)
        for m in _TOKEN.finditer(text):
            i, token = len(row), m.group()
            digits = _NOT_DIGIT.sub("", token)
            row.append(r)
            start.append(m.start())
            end.append(m.end())
            features.append(_features(token, digits))
            if i > first and m.start() == previous_end + 1:
                links.append((i - 1, i, 0))
                features[i - 1][-2] = features[i][-1] = 1
            previous_end = m.end()
            for other in {seen[k] for k in _likeness_keys(token, digits) if k in seen}:
                links.append((other, i, 1))
            for k in _likeness_keys(token, digits):
                seen[k] = i
    return Graph(np.array(row, np.int64), np.array(start, np.int64), np.array(end, np.int64),
                 np.array(features, float).reshape(-1, len(FEATURES)), np.array(links, np.int64).reshape(-1, 3))


@dataclass(frozen=True)
class Field:
    """node: weight of each label for each feature; pair: weight of each pair
    of labels for each type of link."""
    node: np.ndarray
    pair: np.ndarray

    def marginals(self, g: Graph, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """Chances of the labels of each token and of the label pairs of each link."""
        score = g.features @ self.node.T
        a, b, kind = g.links.T
        pair = self.pair[kind]
        forth = np.zeros((len(a), len(LABELS)))
        back = np.zeros_like(forth)

        def beliefs() -> np.ndarray:
            total = score.copy()
            np.add.at(total, b, forth)
            np.add.at(total, a, back)
            return total

        for _ in range(rounds if len(a) else 0):
            total = beliefs()
            forth, back = (0.5 * forth + 0.5 * _log_mean(pair + (total[a] - back)[:, :, None], 1),
                           0.5 * back + 0.5 * _log_mean(pair + (total[b] - forth)[:, None, :], 2))
        total = beliefs()
        joint = pair + (total[a] - back)[:, :, None] + (total[b] - forth)[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        return chance / chance.sum(1, keepdims=True), joint / joint.sum(axis=(1, 2), keepdims=True)


def _log_mean(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    out = np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
    return out - out.mean(axis=1, keepdims=True)


def train(texts: list[str], steps: int = 200, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit a field to texts by gradient steps on the likelihood, with loopy
    belief propagation for the expectations. Without any token to learn from,
    the field calls everything "other"."""
    examples = [careless_copies(t) for t in texts]
    g = build_graph([t for t, _ in examples])
    node, pair = np.zeros((len(LABELS), len(FEATURES))), np.zeros((2, len(LABELS), len(LABELS)))
    node[0, 0] = 2.0
    if not len(g.row):
        return Field(node, pair)
    truth = token_labels(g, [s for _, s in examples])
    want_node = np.eye(len(LABELS))[truth].T @ g.features
    want_pair = np.zeros_like(pair)
    a, b, kind = g.links.T
    np.add.at(want_pair, (kind, truth[a], truth[b]), 1)
    scale = np.maximum(np.bincount(kind, minlength=2), 1)[:, None, None]
    for _ in range(steps):
        chance, joint = Field(node, pair).marginals(g, rounds=6)
        have = np.zeros_like(pair)
        np.add.at(have, kind, joint)
        node = node + rate * ((want_node - chance.T @ g.features) / np.sqrt(
            (g.features.sum(0) + 1) * len(g.row)) - decay * node)
        pair = pair + rate * ((want_pair - have) / scale - decay * pair)
    return Field(node, pair)


def careless_copies(text: str) -> tuple[str, list[Span]]:
    """The text with a second, careless mention of every item, and all spans:
    phone numbers lose their prefix, addresses what follows their last dot."""
    spans = pattern_spans(text)
    for start, kind, end in list(spans):
        item = text[start:end]
        if kind == 3 and " " in item:
            item = item.partition(" ")[2]
        elif kind == 0:
            item = item.rpartition(".")[0]
        else:
            continue
        spans.append((len(text) + 1, kind, len(text) + 1 + len(item)))
        text = f"{text} {item}"
    return text, spans


def token_labels(g: Graph, spans: list[list[Span]]) -> np.ndarray:
    """The kind whose span covers a token's digits or @, else "other"."""
    out = np.zeros(len(g.row), np.int64)
    bounds = np.searchsorted(g.row, np.arange(len(spans) + 1))
    for r, own in enumerate(spans):
        lo, hi = bounds[r], bounds[r + 1]
        for start, kind, end in own:
            i = lo + np.searchsorted(g.end[lo:hi], start, side="right")
            j = lo + np.searchsorted(g.start[lo:hi], end)
            out[i:j] = kind + 1
    return out


def find(texts: list[str], field: Field, certainty: float = 0.9) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the pattern spans and the spans only the field finds.

    A field span is a run of neighbouring tokens with one label, each at least
    certainty likely and linked, directly or through others, to a token in a
    pattern span; it overlaps no pattern span. Tokens in pattern spans keep the
    patterns' labels.
    """
    base = [pattern_spans(t) for t in texts]
    with_items = [r for r, spans in enumerate(base) if spans]
    out = [(spans, []) for spans in base]
    g = build_graph([texts[r] for r in with_items])
    if not len(g.row):
        return out
    known = token_labels(g, [base[r] for r in with_items])
    fixed = np.where(np.arange(len(LABELS)) == known[:, None], 50.0, 0.0) * (known > 0)[:, None]
    pinned = Graph(g.row, g.start, g.end, np.hstack([g.features, fixed]), g.links)
    chance, _ = Field(np.hstack([field.node, np.eye(len(LABELS))]), field.pair).marginals(pinned)
    label = chance.argmax(1)
    linked = known > 0
    similar = g.links[g.links[:, 2] == 1].tolist()
    for a, b, _ in similar + similar[::-1]:
        linked[a] = linked[b] = linked[a] or linked[b]
    sure = linked & (label > 0) & (chance.max(1) >= certainty) & (known == 0)
    i = 0
    while i < len(sure):
        if not sure[i]:
            i += 1
            continue
        j = i + 1
        while j < len(sure) and sure[j] and label[j] == label[i] and g.row[j] == g.row[i] and g.start[j] == g.end[j - 1] + 1:
            j += 1
        r = with_items[g.row[i]]
        text = texts[r]
        start, end = int(g.start[i]), int(g.end[j - 1])
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if start < end and not any(s < end and start < e for s, _, e in base[r]):
            out[r][1].append((start, int(label[i]) - 1, end))
        i = j
    return out


RESULT = pa.struct([("base", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))),
                    ("added", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])))])
_SPANS = "array<struct<start: long, kind: string, end: long>>"


def _named(spans: list[Span]) -> list[dict]:
    return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans]


def find_personal_data(text: Column, field: Field) -> Column:
    """Struct of base and added spans of each text, by start and then kind.

    start and end count code points, end exclusive. base spans come from the
    patterns, added ones from the field. A null or empty text has none.
    """
    def spans(texts: pa.Array) -> pa.Array:
        parts = [pa.array([{"base": _named(b), "added": _named(a)} for b, a in find(part.to_pylist(), field)],
                          RESULT) for part in split_rows(text_array(texts))]
        return pa.concat_arrays(parts)
    return column_function(spans, f"struct<base: {_SPANS}, added: {_SPANS}>")(text)


def fit_field(docs: DataFrame, max_rows: int = 2_000, **options) -> Field:
    """Train on at most max_rows documents that hold an @ or a +, chosen by a
    hash of doc_id."""
    chosen = (docs.where(F.col("text").contains("@") | F.col("text").contains("+"))
              .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    return train([r.text for r in texts.select("text").toLocalIterator()], **options)


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets."""
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(texts.to_pylist(), found.to_pylist()):
            last, parts = 0, []
            for s in sorted(own or (), key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= last:
                    parts += [t[last:s["start"]], f"[{s['kind']}]"]
                last = max(last, s["end"])
            out.append("".join([*parts, t[last:]]) if parts else t)
        return pa.array(out, pa.string())
    return column_function(masked, "string")(text, spans)
