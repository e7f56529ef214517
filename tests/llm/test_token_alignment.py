"""Token alignment against a plain walk over both tokenizations."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from paddock.llm import token_alignment
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_of(text, tokenizers):
    """Ids of both sides between two boundaries that they share."""
    groups, ids = [], [list(x) for x in tokenizers.encode(text or "")]
    while ids[0]:
        group, size = ([], []), [0, 0]
        while not size[0] or size[0] != size[1]:
            side = 0 if size[0] <= size[1] else 1
            group[side].append(int(ids[side].pop(0)))
            size[side] += len(tokenizers.sides[side].pieces[group[side][-1]])
        groups.append(group)
    return groups


@pytest.mark.parametrize("share_bytes", [1, 1 << 24])
def test_equals_a_plain_count(spark, documents, prose, paths, share_bytes, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARE_BYTES", share_bytes)
    monkeypatch.setattr(token_alignment, "RADIX", 3)
    texts = [*[t for t in ODD_TEXTS if not t or len(t) < 1000], *[" ".join(prose(n)) for n in (3, 40, 200)],
             "<|endoftext|> <s>", "a▁b", "  two  spaces ", "=" * 3000, "-" * 501]
    tokenizers = token_alignment.TokenizerPair(*[open(p, "rb").read() for p in paths])
    groups = [groups_of(t, tokenizers) for t in texts]
    links = [[(a, b) for one, two in g for a in one for b in two] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(highest.get(a, 0), n)
    expected = []
    for i, (g, found) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        expected.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(found),
                         hashlib.sha256(text.encode()).hexdigest() if g else "",
                         sum(count[p] == highest[p[0]] for p in found), sum(count[p] for p in found)))
    found = token_alignment.align_documents(documents(texts).repartition(3), *paths)
    assert sorted(map(tuple, found.collect())) == expected


def test_no_documents(spark, documents, paths):
    assert token_alignment.align_documents(documents([""]).limit(0), *paths).count() == 0
    assert [tuple(r)[1:5] for r in token_alignment.align_documents(documents([None]), *paths).collect()] == [(0, 0, 0, 0)]
