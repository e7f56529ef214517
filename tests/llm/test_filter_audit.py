"""The filter audit against filters that are really applied one after another."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from paddock.llm import filter_audit


def failed_by(docs):
    """Letters of the filters that each (doc_id, text) fails, in plain Python."""
    seen, out = {}, []
    for _, text in docs:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                 "D": any(c in "#$%&*|" for c in text), "E": text in seen}
        seen[text] = True
        out.append({letter for letter, fails in tests.items() if fails})
    return out


def test_counts_equal_filters_run_in_every_order(spark, prose):
    long = " ".join(f"{w}{i}" for i, w in enumerate(prose(120)))
    texts = [long, long, long + " #", long.upper(), " ".join(["a b"] * 80), None, "", "short", "short", "SHORT $", long + "\t\n",
             long.replace(" ", " ")]
    docs = [(i, t) for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (7, 0, 1), (8, 1, None), (8, 1, None), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 1, 8}, {1, 7}
    frame = spark.createDataFrame([(i, t, None if i % 2 else "en", "clash") for i, t in docs],
                                  "doc_id long, text string, lang string, words string")
    filters = filter_audit.basic_filters()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
             filter_audit.audit(filter_audit.count_outcomes(frame, labels, filters), filters.letters).collect()}

    expected = {}
    failed = failed_by(docs)
    for part, ids in (("en", range(0, 12, 2)), ("", range(1, 12, 2))):
        total, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failed[i]}
                left -= gone
                total[letter] += len(gone)
                steps["".join(order), step] = (
                    len(left), len(gone), sum(letter in failed[i] for i in ids) - len(gone),
                    sum(failed[i] == {letter} for i in ids), len(gone & good), len(gone & toxic))
        expected |= {(part, order, step): (*counts, total[order[step - 1]]) for (order, step), counts in steps.items()}
    assert found == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    filters = filter_audit.basic_filters()
    assert filter_audit.audit(filter_audit.count_outcomes(docs, labels, filters), filters.letters).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_least_squares_gives_the_average_over_orders(n):
    removals = [(c * 7 + c.bit_count() ** 2) % 23 if c else 0 for c in range(1 << n)]
    orders = list(permutations(range(n)))
    expected = [Fraction(sum(removals[sum(1 << j for j in o[:o.index(i) + 1])] - removals[sum(1 << j for j in o[:o.index(i)])]
                             for o in orders), len(orders)) for i in range(n)]
    assert filter_audit.fair_shares(removals, n) == expected
