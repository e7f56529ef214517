"""Line, passage and document deduplication and fingerprints on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.llm import fingerprints, fuzzy_lines, near_duplicates, repeated_passages
from paddock.llm.fm_index import FmIndex
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_hand(texts, percent=85):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_match_a_comparison_of_all_pairs(documents, prose):
    base = prose(120)
    texts = [*ODD_TEXTS, "One Two three", "one two THREE"]
    for i in range(25):
        copy = list(base)
        for k in range(i % 6):
            copy[(i * 31 + k * 17) % len(copy)] = f"changed{i}x{k}"
        texts += [" ".join(copy), " ".join(prose(60))]
    rows = near_duplicates.group_documents(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == groups_by_hand(texts)
    assert near_duplicates.group_documents(documents([])).count() == 0


def test_members_at_the_edge_of_a_large_group_join_it(documents, prose):
    # Made-up copies of one text. Most are only like the least changed ones, which come last.
    base, rng = prose(400), random.Random(1)
    texts = []
    for i in range(300):
        copy = list(base)
        for k in rng.sample(range(400), 7 - i * 8 // 300):
            copy[k] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    rows = near_duplicates.group_documents(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == groups_by_hand(texts)


def test_only_pairs_that_may_be_alike_are_confirmed(spark, documents, prose):
    # Made-up copies of one text, one with few words changed and one with many.
    base = prose(600)
    near = [f"changed{i}" if i % 100 == 50 else w for i, w in enumerate(base)]
    far = [f"changed{i}" if i % 12 == 5 else w for i, w in enumerate(base)]
    texts = documents([" ".join(base), " ".join(near), " ".join(far)])
    codes = texts.select("doc_id", near_duplicates.sketch(F.col("text")).alias("s")).select("doc_id", "s.n", "s.codes").checkpoint()
    pairs = codes.where("doc_id = 0").crossJoin(codes.toDF("other", "m", "others"))
    alike = near_duplicates.may_be_alike("codes", "others", "least(n, m)", 85)
    assert {r.other for r in pairs.where(alike).collect()} == {0, 1}


def test_index_finds_every_window():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 4, 500), 0)
    start = np.arange(480)
    low, high = FmIndex(text, 6).search(text, start, 6)
    runs = [tuple(text[i:i + 6]) for i in range(495)]
    assert (high - low).tolist() == [runs.count(tuple(text[i:i + 6])) for i in start]


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_passages_match_a_plain_search(documents, prose, crowd):
    passage, edge = prose(30), prose(13)
    texts = [*ODD_TEXTS, *[" ".join([*prose(9), *passage, *prose(7)]) for _ in range(8)],
             " ".join(edge), " ".join([*edge, "tail"]), " ".join(edge[:12]), " ".join(passage)]
    seen, want = {}, []
    for d, t in enumerate(texts):
        for i in range(len(w := WORD.findall(t or "")) - 12):
            seen.setdefault(tuple(w[i:i + 13]), d)
    for d, t in enumerate(texts):
        w = WORD.findall(t or "")
        gone = {j for i in range(len(w) - 12) if seen[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        want.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    out = repeated_passages.remove_repeats(documents(texts), crowd=crowd, shard_words=50).orderBy("doc_id")
    assert [(r.n_words, r.n_removed, r.kept) for r in out.collect()] == want


def test_like_lines_leave_one_occurrence(documents, prose):
    line = " ".join(prose(60))
    near = line.replace(line.split()[30], line.split()[30] + "a", 1)
    texts = [f"first\n{line}", f"{line.upper()}!\nown words stay here with {prose(1)[0]}", f"short\n{near}", None, "", "short"]
    out = fuzzy_lines.drop_repeated_lines(documents(texts)).orderBy("doc_id").collect()
    assert out[0].text == texts[0] and out[1].text == texts[1].split("\n")[1]
    assert [r.text for r in out[3:]] == [None, "", "short"]
    assert [r.n_removed for r in out[:2]] == [0, 1] and out[3].n_lines == 0 and out[0].quality == "clash"
    distance = fuzzy_lines.drop_repeated_lines(documents([line, near]), most_edits=0).where("n_removed > 0")
    assert distance.count() == 0
    assert fuzzy_lines.drop_repeated_lines(documents(ODD_TEXTS)).count() == len(ODD_TEXTS)
    assert fuzzy_lines.drop_repeated_lines(documents([])).count() == 0


def test_texts_of_like_lines_do_not_pass_through_the_driver(documents, prose, monkeypatch):
    line = prose(60)
    monkeypatch.delattr(F, "broadcast")
    out = fuzzy_lines.drop_repeated_lines(documents([" ".join(line), " ".join([*line[:-1], "other"])]))
    assert out.agg(F.sum("n_removed")).first()[0] == 1


def test_edits_allowed_grow_with_the_line(documents, prose):
    words = prose(200)
    longer = [*words[:100], words[100] + "a" * 40, *words[101:]]
    out = fuzzy_lines.drop_repeated_lines(documents([" ".join(words), " ".join(longer)])).orderBy("doc_id")
    assert [r.n_removed for r in out.collect()] == [0, 1]


def test_like_lines_meet_whichever_word_differs(spark, documents, prose):
    words = prose(200)
    hashed = spark.createDataFrame([(w,) for w in words], "word string").orderBy(F.xxhash64("word"))
    first = hashed.first().word
    near = [w + "a" if w == first else w for w in words]
    out = fuzzy_lines.drop_repeated_lines(documents([" ".join(words), " ".join(near)])).orderBy("doc_id")
    assert [r.n_removed for r in out.collect()] == [0, 1]


def words_to_edit(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_line_groups_are_found_nearly_as_by_comparing_all_pairs(documents, prose):
    # Made-up lines, each with copies in which up to three of 30 words differ.
    rng, lines = random.Random(2), []
    for _ in range(25):
        base = prose(30)
        for copy in range(5):
            line = list(base)
            for k in rng.sample(range(30), rng.randint(0, 3) if copy else 0):
                line[k] = prose(1)[0] + "x"
            lines.append(line)
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if group[i] != group[j] and 5 * words_to_edit(a, b) <= max(len(a), len(b)):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    repeated = {i for i, g in enumerate(group) if g != i}
    out = fuzzy_lines.drop_repeated_lines(documents([" ".join(x) for x in lines]))
    removed = {r.doc_id for r in out.where("n_removed = 1").collect()}
    assert len(repeated) == 100 and len(removed) >= 90
    # Where a link is missed, a group may fall in two, each with a line that stays.
    assert removed <= repeated


def test_fingerprints_ignore_order_and_take_updates(documents):
    docs = documents(["a b.\nc d\ne", "e\nc d\na b.", "a b.\nc d", "e", None, ""])
    prints = fingerprints.fingerprint(docs)
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert by_id[0] == by_id[1] != by_id[2] and by_id[4] == by_id[5] and sum(by_id[4]) == 0
    pair = prints.alias("a").where("doc_id = 2").crossJoin(prints.alias("b").where("doc_id = 3"))
    both = pair.select(fingerprints.insert(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("sum")).first()["sum"]
    assert both == by_id[0] and [x - y for x, y in zip(both, by_id[3])] == by_id[2]


def test_edited_copies_are_nearer_than_neighbours(documents, prose):
    texts = [". ".join(" ".join(prose(6)) for _ in range(40)) for _ in range(12)] + ["", None, "é" * 7]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(texts)).collect()}
    assert len(rows) == len(texts) and all(rows[i].near_edited > 0.3 > rows[i].near_next for i in range(1, 12))
    assert rows[14].n_chars == 7 and rows[13].near_edited == 1.0
    assert len(fingerprints.compare_with_edits(documents(["only"])).collect()) == 1
    assert fingerprints.compare_with_edits(documents([])).count() == 0


def test_groups_of_links(spark):
    from paddock.llm.components import smallest_linked
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (50, 61), (55, 61), (52, 55)] + [(70, i) for i in range(71, 90)]
    found = {r.item: r.root for r in smallest_linked(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **dict.fromkeys([52, 55, 60, 61], 50),
                     **{i: 70 for i in range(71, 90)}}


def test_groups_that_share_one_item_become_one(spark):
    from paddock.llm.components import smallest_linked
    links = spark.createDataFrame([(1, 5), (2, 5), (2, 6)], "a long, b long")
    assert {r.item: r.root for r in smallest_linked(links).collect()} == {2: 1, 5: 1, 6: 1}
