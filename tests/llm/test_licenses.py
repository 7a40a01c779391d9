"""Which licenses texts name, compared with a plain search for the phrases."""

import random
import re

import made
from tidings.llm import jobs, licenses

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _phrases(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), sorted(places)


def _labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs).orderBy("doc_id").collect()
    return [[x.label for x in r.licenses] for r in rows]


def test_stated_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = "Under the MIT license|under|the|mit|license|Apache License, Version 2.0|apache|version|2|CC-BY-NC|cc|by|nc|nd|İ|K|é|...|\n|4.0".split("|")
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " . ", "cc by nc " * 3000, "x" * 100_000, "underthemitlicense", "under the mıt license"]
    docs = made.documents(spark, texts + made.texts())
    for r in licenses.find_licenses(docs).collect():
        want = _phrases(r.text)
        assert (r.n_words, sorted((p.start, p.label) for p in r.phrases)) == want, r.text
    assert licenses.find_licenses(made.empty(spark)).count() == 0


def test_names_are_found_in_their_contexts(spark):
    assert _labels(
        spark,
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This work is licensed under the GNU General Public License, version 3.",
        "Available under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "the MIT campus; with artistic license; python and apache helicopters; an open database",
        "Das Haus mit Garten. All rights reserved.",
    ) == [["lgpl-2.1"], ["gpl-3"], ["cc-by-sa"], ["bsd"], [], ["all-rights-reserved"]]


def test_a_detection_inside_a_stronger_or_longer_one_is_dropped(spark):
    # The exact name covers the shorter ones; the stated phrase inside it is stronger and stays.
    assert _labels(spark, "cc-by-sa 4.0", "CC BY-NC-ND 4.0") == [["cc-by-sa"], ["cc-by-nc-nd", "cc-by-nc"]]
    docs = spark.createDataFrame([("gpl v3 " * 200,)], "text string")
    found = licenses.find_licenses(docs).first().licenses
    assert [(x.start, x.end, x.label) for x in found] == [(i, i + 2, "gpl-3") for i in range(0, 400, 2)]


def test_every_rule_is_tried_at_its_own_key_word():
    rules = licenses.rules()
    assert len(rules) > 300
    for rule in rules:
        assert re.compile(rule.pattern) and rule.pattern.count("@") == 1


def test_stored_documents_are_scanned_whole(spark, sf0001):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = jobs.license_statements(spark, sf0001).collect()
    assert len(rows) == len(docs) and any(r.n_base for r in rows)
    for r in rows:
        n, places = _phrases(docs[r.doc_id])
        starts, labels = [p for p, _ in places], sorted({x for _, x in places})
        assert (r.n_words, r.n_base, r.base_labels) == (n, len(places), ",".join(labels))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score > 0) == bool(r.labels)
