"""Quality rules, license scan, personal data and URL filter on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import licenses, pii, quality_rules, url_filter
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def test_counts_match_a_plain_count(documents, prose):
    passage = " ".join(prose(12))
    texts = [*ODD_TEXTS, f"{passage} # {passage}", "same line\nsame line\n\nsame line", " ".join(prose(300))]
    rows = quality_rules.judge(documents(texts), []).orderBy("doc_id").select("quality.*").collect()
    assert [tuple(r)[:5] for r in rows] == [counts_by_hand(t) for t in texts]
    assert [r.base_failed for r in rows][-1] is False and rows[0].base_failed and rows[8].base_failed


def test_learned_rules_find_held_out_junk(documents, prose):
    def junk():
        return " ".join(w + "###" for w in prose(40))

    def fine():
        return " ".join(prose(40))
    docs = documents([junk() if i % 4 == 0 else fine() for i in range(200)])
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    rules = quality_rules.fit_rules(docs, labels)
    held_out = documents([junk() if i % 4 == 0 else fine() for i in range(80)])
    kept = {r.doc_id: r.quality.kept for r in quality_rules.judge(held_out, rules).collect()}
    assert rules and all(kept[i] == (i % 4 != 0) for i in kept)


def test_no_labels_give_no_rules(documents, spark):
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.fit_rules(documents(["a"]), empty) == []
    assert quality_rules.learn_rules({"x": np.zeros(0)}, np.zeros(0, bool)) == []
    assert quality_rules.judge(documents([]), []).count() == 0


def scan(docs):
    return [r.f for r in docs.orderBy("doc_id").select(licenses.scan_licenses(F.col("text")).alias("f")).collect()]


def test_licenses(documents):
    found = scan(documents([
        "Licensed under the Apache License, Version 2.0.",
        "GNU Lesser General Public License v3, not the GNU General Public License",
        "the mit license and the Mit-License", "no terms here", *ODD_TEXTS]))
    assert [d.label for d in found[0].found] == ["apache-2.0"] and found[0].base[0].start == 3
    assert [d.label for d in found[1].found] == ["lgpl-3", "gpl"] and len(found[1].base) == 1
    assert [b.start for b in found[2].base] == [1, 5]
    assert all(not f.base and not f.found for f in found[3:])
    assert found[4].n_words == 0


def test_statements_are_found_in_the_wording_of_the_licenses(documents):
    found = scan(documents([
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "This is free and unencumbered software released into the public domain.",
        "Copyright (c) The Regents of the University of California. All rights reserved."]))
    assert [[d.label for d in f.found] for f in found] == [
        ["mit"], ["bsd"], ["isc"], ["isc"], ["public-domain"], ["all-rights-reserved"]]


def test_a_detection_inside_a_stronger_one_goes():
    weak, strong = licenses.signatures()[-1], licenses.signatures()[0]
    kept = licenses.resolve([licenses.Detection(1, 3, weak), licenses.Detection(0, 4, strong),
                             licenses.Detection(3, 6, weak)])
    assert [(d.start, d.end) for d in kept] == [(0, 4), (3, 6)]
    assert len(licenses.signatures()) > 200


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


@pytest.mark.parametrize("text", [
    "a@b.c", "a@b.c@d.e", "@b.c@d.e", "x a@b.c_d@e.f", "a@b", "a.b@c..d", "é@x.y", "me@here.org.", "a@-.-a@b.c"])
def test_addresses_are_found_as_a_search_from_the_left_finds_them(text):
    assert [(s, e) for s, k, e in pii.pattern_spans(text) if k == 0] == [m.span() for m in EMAIL.finditer(text)]


def test_fixed_patterns():
    # Made-up addresses and numbers.
    text = "10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 x +1 (555) 010-9999 +12 3"
    assert [(text[s:e], pii.KINDS[k]) for s, k, e in pii.pattern_spans(text)] == [
        ("10.0.0.255", "ip"), ("+1 (555) 010-9999", "phone")]
    assert pii.pattern_spans("4111 1111 1111 1111") == [(0, 2, 19)]


def test_a_careless_second_mention_is_found_and_masked(documents):
    # Made-up numbers and addresses.
    texts = [f"call +1 (407) 555-{i:04d} or write to bob{i}@mail.example.com and wait {i} days for {i * 7919}" for i in range(200)]
    field = pii.fit_field(documents(texts))
    docs = documents(["call +1 (407) 555-7710 today. Again: (407) 555-7710, and 12345 units", "(407) 555-7710", *ODD_TEXTS])
    found = docs.withColumn("f", pii.find_personal_data(F.col("text"), field)).withColumn(
        "masked", pii.mask(F.col("text"), F.expr("concat(f.base, f.added)"))).orderBy("doc_id").collect()
    assert found[0].masked == "call [phone] today. Again: [phone], and 12345 units"
    assert found[1].masked == "(407) 555-7710" and found[2].masked is None
    assert all(not r.f.base and not r.f.added for r in found[1:])


def test_urls(spark):
    rules = [url_filter.UrlRule("allow", "org/"), url_filter.UrlRule("block", "example.org/es/")]
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/", "http://badexample.org/es/", "http://org",
            None, "no scheme", "ftp://x.net#/a", "http://spam-casino.net/win"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    good = [(f"site{i}.net", f"/page/{i}", "allow") for i in range(50)]
    bad = [(f"casino{i}.net", f"/win/{i}", "block") for i in range(50)]
    model = url_filter.fit(spark.createDataFrame(good + bad, "host string, path string, verdict string"))
    rows = url_filter.judge(pages, rules, model).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/", "org/"),
        ("badexample.org", "/es/", "org/"), ("org", "", None), ("", "", None), ("", "", None), ("x.net", "", None),
        ("spam-casino.net", "/win", None)]
    assert rows[0].verdict == "block" and rows[1].verdict == "allow" and rows[7].verdict == "block"


def test_url_model_on_held_out_urls(spark):
    rows = [(f"{'pills' if i % 3 == 0 else 'news'}{i * 37}.com", f"/{i}", "block" if i % 3 == 0 else "allow") for i in range(400)]
    data = spark.createDataFrame(rows, "host string, path string, verdict string")
    model = url_filter.fit(data.limit(300))
    test = [r for r in rows[300:]]
    frame = spark.createDataFrame(test, "host string, path string, verdict string")
    judged = frame.select("verdict", model.block_chance(F.col("host"), F.col("path")).alias("p")).collect()
    assert sum((r.p > 0.5) == (r.verdict == "block") for r in judged) >= 0.95 * len(judged)
    assert url_filter.fit(data.limit(0)).weights[-1] < 0


def test_texts_that_once_stopped_a_scan(spark, documents):
    long_part = documents(["0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1"])
    found = [r.f.base for r in long_part.select(pii.find_personal_data(F.col("text"), pii.fit_field(long_part)).alias("f")).collect()]
    assert [[(s.kind, s.start, s.end) for s in spans] for spans in found] == [[("ip", 0, 5006)], []]
    short = documents(["GNU General"]).select(licenses.scan_licenses(F.col("text")).alias("f")).first().f
    assert short.n_words == 2 and short.base == []


def test_overlapping_detections_in_linear_time():
    def signature(label, priority):
        return licenses.Signature(label, "", None, priority, 1.0)
    rng = random.Random(3)
    found = list({licenses.Detection(at := rng.randrange(40), at + rng.randrange(1, 9), signature(rng.choice("abc"), rng.randrange(3)))
                  for _ in range(120)})
    kept = []
    for d in sorted(found, key=lambda d: (-d.signature.priority, d.start - d.end, d.start, d.signature.label)):
        if not any(k.start <= d.start and d.end <= k.end for k in kept):
            kept.append(d)
    assert sorted(licenses.resolve(found), key=repr) == sorted(kept, key=repr)
    many = [licenses.Detection(i, i + 3, signature("a", 1)) for i in range(100_000)]
    assert len(licenses.resolve(many)) == len(many)
