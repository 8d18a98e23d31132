"""License phrases against plain Python, and overlapping signature rules."""

import random
import re
import time

from millrace.llm import licenses
from tests.llm.rows import documents, odd_texts, words

TEXTS = ["Licensed under the Apache License, Version 2.0.", "MIT License mit license! MIT\nLicense",
         "the GNU Lesser General Public License and the GNU General Public License, version 3",
         "Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "SPDX-License-Identifier: GPL-2.0",
         "submit license emit licenses", "no grant here", "Kelvin mit Lİcense", "x gpl" + "1" * 3000 + "z"]


def base(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(found))
          if found[i: i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return (len(found), len(at), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in at})))


def test_phrases_equal_plain_search(spark, tmp_path):
    rng, texts = random.Random(7), odd_texts() + TEXTS
    for _ in range(60):
        body = words(rng, rng.randrange(1, 80))
        for _ in range(rng.randrange(4)):
            body.insert(rng.randrange(len(body) + 1), rng.choice([*licenses.PHRASES, "MIT", "License", "GPL v3"]))
        texts.append(rng.choice([" ", ", ", "\n"]).join(body))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in licenses.run_document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text), text
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_longer_detections_win(spark):
    got = licenses.scan_licenses(documents(spark, TEXTS, extra=True)).orderBy("doc_id").collect()
    labels = [[d.label for d in r.detections or []] for r in got]
    assert labels == [["apache"], ["mit"] * 3, ["lgpl", "gpl"], ["cc by nc"], ["mit"], ["gpl"], [], [], [], []]
    assert len(licenses.rules()) > 200


WORDINGS = {
    "Released under 3-clause BSD": "bsd", "Creative\nCommons Attribution": "cc by", "CC_BY 4.0": "cc by", "CC-Zero": "cc0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
    "Neither the name of the example project nor the names of its contributors may be used to endorse or promote "
    "products derived from this software": "bsd",
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License": "gpl", "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc by nc sa",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc", "we need permission for free software": None, "a beer and apache helicopters": None}


def test_wording_of_licenses(spark):
    got = licenses.scan_licenses(documents(spark, list(WORDINGS))).orderBy("doc_id").collect()
    for r, label in zip(got, WORDINGS.values()):
        assert {d.label for d in r.detections or []} == ({label} - {None}), r.text


def test_places_and_time_of_many_notices(spark):
    """Thousands of notices in one text take seconds, and each is found where it stands."""
    text = "Released under the MIT License. é1 " * 16_000
    began = time.monotonic()
    r = licenses.scan_licenses(documents(spark, [text])).first()
    assert time.monotonic() - began < 40
    assert len(r.detections) == 16_000
    assert all(r.license_words[d.start - 1: d.end - 1] == " released  under  the  mit  license " for d in r.detections)


def test_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
