"""License scans by ordered signature rules, in Spark expressions only.

A rule is a pattern over normalised words with a label, a keyword and a weight. Some
know the wording of a license, others the ways in which texts name one. Only texts
with one of the rules' gates are normalised, and only rules whose own
keyword they contain are tried. Where detections overlap, one that lies within
another gives way to the longer one, and of equal ones the first rule stays.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.store import read_corpus

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: License names as patterns over lower-case words, with keyword and label; specific ones first.
NAMES = [
    ("gnu affero general public license", "affero", "agpl"),
    ("agpl( v)?( ?[0-9]++)*+", "agpl", "agpl"),
    ("(gnu )?(lesser|library) general public license", "general", "lgpl"),
    ("lgpl( v)?( ?[0-9]++)*+", "lgpl", "lgpl"),
    ("(gnu )?general public license", "general", "gpl"),
    ("(gnu )?gpl( v)?( ?[0-9]++)*+", "gpl", "gpl"),
    ("gnu free documentation license", "documentation", "gfdl"),
    ("apache( software)? license", "apache", "apache"),
    ("(mit|expat) license", "license", "mit"),
    ("(bsd|berkeley)( [0-9])?( clause)? license", "license", "bsd"),
    ("[023] clause bsd( license)?", "bsd", "bsd"),
    ("isc license", "isc", "isc"),
    ("mozilla public license", "mozilla", "mpl"),
    ("eclipse public license", "eclipse", "epl"),
    ("eclipse distribution license", "eclipse", "edl"),
    ("common development and distribution license", "common", "cddl"),
    ("common public license", "common", "cpl"),
    ("european union public licen[cs]e", "european", "eupl"),
    ("boost software license", "boost", "bsl"),
    ("business source license", "business", "busl"),
    ("server side public license", "server", "sspl"),
    ("artistic license", "artistic", "artistic"),
    ("academic free license", "academic", "afl"),
    ("open software license", "software", "osl"),
    ("open font license", "font", "ofl"),
    ("open database license", "database", "odbl"),
    ("python software foundation license", "python", "psf"),
    ("zlib( libpng)? license", "zlib", "zlib"),
    ("microsoft public license", "microsoft", "ms pl"),
    ("(the )?unlicense", "unlicense", "unlicense"),
    ("cc by nc nd", "cc  by", "cc by nc nd"),
    ("cc by nc sa", "cc  by", "cc by nc sa"),
    ("cc by nc", "cc  by", "cc by nc"),
    ("cc by nd", "cc  by", "cc by nd"),
    ("cc by sa", "cc  by", "cc by sa"),
    ("cc by", "cc  by", "cc by"),
    ("cc0", "cc0", "cc0"),
    ("cc zero", "cc  zero", "cc0"),
    ("creative commons attribution noncommercial noderiv(ative)?s", "creative", "cc by nc nd"),
    ("creative commons attribution noncommercial sharealike", "creative", "cc by nc sa"),
    ("creative commons attribution non ?commercial", "creative", "cc by nc"),
    ("creative commons attribution share ?alike", "creative", "cc by sa"),
    ("creative commons attribution", "creative", "cc by"),
]

#: Sentences that belong to one license, with keyword and label; ``*`` stands for up to twelve words.
SIGNATURES = [
    ("permission is hereby granted free of charge to any person or organization obtaining a copy", "permission", "bsl"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "permission", "mit"),
    ("the above copyright notice and this permission notice shall be included in all copies", "permission", "mit"),
    ("permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted", "permission", "isc"),
    ("permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement", "permission", "postgresql"),
    ("permission to use copy modify and distribute this software and its documentation for any purpose", "permission", "hpnd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided", "permission", "0bsd"),
    ("permission is granted to anyone to use this software for any purpose including commercial applications", "permission", "zlib"),
    ("altered source versions must be plainly marked as such", "altered  source", "zlib"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "redistribution", "bsd"),
    ("redistributions of source code must retain the above copyright notice", "redistributions", "bsd"),
    ("redistributions in binary form must reproduce the above copyright notice", "redistributions", "bsd"),
    ("neither the name of * may be used to endorse or promote products derived from this software", "neither  the  name", "bsd"),
    ("all advertising materials mentioning features or use of this software must display the following acknowledge?ment", "advertising  materials", "bsd 4 clause"),
    ("this product includes software developed by the openssl project", "openssl", "openssl"),
    ("this product includes software developed by the apache software foundation", "apache", "apache"),
    ("you may not use this file except in compliance with the license", "license", "apache"),
    ("unless required by applicable law or agreed to in writing software distributed under the license", "license", "apache"),
    ("apache org licenses license( [0-9]+)*", "apache", "apache"),
    ("this (program|file|software|package) is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free  software", "gpl"),
    ("this (program|library|file|software|package) is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license", "free  software", "lgpl"),
    ("this (program|file|software|package) is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", "free  software", "agpl"),
    ("everyone is permitted to copy and distribute verbatim copies of this license document", "license", "gpl"),
    ("the licenses for most software and other practical works are designed to take away your freedom", "license", "gpl"),
    ("gnu org licenses agpl", "gpl", "agpl"),
    ("gnu org licenses lgpl", "gpl", "lgpl"),
    ("gnu org licenses( old licenses)? gpl", "gpl", "gpl"),
    ("gnu org licenses fdl", "license", "gfdl"),
    ("permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "permission", "gfdl"),
    ("this source code form is subject to the terms of the mozilla public license", "mozilla", "mpl"),
    ("the contents of this file are subject to the mozilla public license", "mozilla", "mpl"),
    ("mozilla org mpl", "mozilla  org", "mpl"),
    ("this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse", "epl"),
    ("the contents of this file are subject to the terms of the common development and distribution license", "license", "cddl"),
    ("licensed under the eupl", "licensed", "eupl"),
    ("this is free and unencumbered software released into the public domain", "public  domain", "unlicense"),
    ("anyone is free to copy modify publish use compile sell or distribute this software", "anyone  is  free", "unlicense"),
    ("(released|placed|dedicated|is|are) (in|into|to) the public domain", "public  domain", "public domain"),
    ("has waived all copyright and related or neighboring rights", "waived  all  copyright", "cc0"),
    ("creativecommons org publicdomain zero", "creativecommons", "cc0"),
    ("creativecommons org licenses by nc nd", "creativecommons", "cc by nc nd"),
    ("creativecommons org licenses by nc sa", "creativecommons", "cc by nc sa"),
    ("creativecommons org licenses by nc", "creativecommons", "cc by nc"),
    ("creativecommons org licenses by nd", "creativecommons", "cc by nd"),
    ("creativecommons org licenses by sa", "creativecommons", "cc by sa"),
    ("creativecommons org licenses by", "creativecommons", "cc by"),
    ("this font software is licensed under the sil open font license", "license", "ofl"),
    ("the font software may be sold as part of a larger software package", "font  software", "ofl"),
    ("psf hereby grants licensee a nonexclusive royalty free world wide license", "license", "psf"),
    ("beopen python open source license agreement", "license", "psf"),
    ("the software shall be used for good not evil", "not  evil", "json"),
    ("you can buy me a beer in return", "a  beer", "beerware"),
    ("university of illinois ncsa open source license", "license", "ncsa"),
    ("this package is free software you can redistribute it and or modify it under the same terms as perl itself", "free  software", "artistic"),
    ("the copyright holder maintains some semblance of artistic control", "artistic", "artistic"),
    ("opensource org licenses mit", "opensource", "mit"),
    ("opensource org licenses bsd", "opensource", "bsd"),
    ("opensource org licenses apache", "opensource", "apache"),
    ("opensource org licenses isc", "opensource", "isc"),
    ("boost org license", "license", "bsl"),
    ("elastic license", "license", "elastic"),
    ("microsoft reciprocal license", "license", "ms rl"),
    ("vim license", "license", "vim"),
    ("sleepycat license", "license", "sleepycat"),
    ("open data commons attribution license", "license", "odc by"),
    ("community data license agreement", "license", "cdla"),
]

#: What a text must contain to be looked at. A rule's gate is the first one in its keyword, else
#: the first of all, which its pattern must have.
GATES = ("licen", "gpl", "bsd", "cc  by", "cc0", "cc  zero", "creative", "permission", "redistribution",
         "free  software", "public  domain", "altered  source", "neither  the  name", "advertising  materials",
         "openssl", "anyone  is  free", "waived  all  copyright", "font  software", "not  evil", "a  beer",
         "artistic", "mozilla  org", "apache")

#: How a text names its license: words before it, words after it, and the weight of such a notice.
FORMS = [
    ("(is |are )?licensed under( the)?( terms of)?( the)?", "", 1.0),
    ("(is |are )?(released|distributed|published|available|provided) under( the)?( terms of)?( the)?", "", 1.0),
    ("spdx license identifier", "", 1.0),
    ("(subject to|governed by|covered by)( the)?( terms of)?( the)?", "", 0.9),
    ("(redistribute|modify|use) it under( the)? terms of( the)?", "", 1.0),
    ("(see|read|copy of)( the)?", "( for (more )?details)?", 0.7),
    ("", "", 0.5),
]

#: Detections collected before they are set aside.
BLOCK = 128
DETECTIONS = "array<struct<start:int,end:int,rule:int,label:string,weight:double>>"
_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Any gate in a raw text: upper-case letters and all separators count as in normalised ones.
_GATE = "(?i)" + "|".join(g.replace("  ", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+") for g in GATES)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, str, float]]:
    """(pattern, keyword, label, weight) of every name in every form, in order of priority.

    Every word of a normalised text stands between two spaces of its own.
    """
    def spaced(words: str) -> str:
        return words.replace(" ", "  ").replace("  ?", "(  )?")

    out = []
    for words, keyword, label in SIGNATURES:
        out.append((f" {spaced(words).replace('  *', '(?:  [^ ]+){0,12}?')} ", keyword, label, 1.0))
    for before, after, weight in FORMS:
        for name, keyword, label in NAMES:
            inside = spaced(f"{before} {name}{after}" if before else f"{name}{after}")
            out.append((f" {inside}( {{2}}version)?( {{2}}[0-9]+)* ", keyword, label, weight))
    for pattern, keyword, *_ in out:
        if not any(g in keyword for g in GATES) and GATES[0] not in pattern:
            raise ValueError(f"no gate leads to the rule{pattern}")
    return out


def normalised(text: Column) -> Column:
    """The lower-case words of ``text``, each between two spaces of its own."""
    words = F.regexp_replace(F.translate(text, _UPPER, _LOWER), _OTHER, "  ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _words_before(words: Column, place: Column) -> Column:
    """Number of words before a place (from 1) in normalised ``words``."""
    ahead = F.substring(words, F.lit(1), place - 1)
    return F.floor((F.length(ahead) - F.length(F.replace(ahead, F.lit(" "), F.lit("")))) / 2)


def _collect(items: Column, state: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Detections that ``step`` collects going through ``items``, with a number kept from item to item.

    ``step`` gets and returns a struct of state and kept. Each append copies what is kept so far, so
    items are taken in blocks of BLOCK and the blocks' results are joined at the end.
    """
    def begin(number: Column) -> Column:
        return F.struct(number.cast("int").alias("state"), F.array().cast(DETECTIONS).alias("kept"))

    def through(all_: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
                             lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)))
        return F.aggregate(blocks, F.array(begin(state)), lambda done, block: F.array_append(
            done, F.aggregate(block, begin(F.element_at(done, -1)["state"]), step)))

    # An array of one binds the items, which would be computed again for each block otherwise.
    return F.flatten(F.transform(F.transform(F.array(items), through)[0], lambda done: done["kept"]))


def detections(words: Column) -> Column:
    """Detections of all rules as an array of (start, end, rule, label, weight), suppressed
    ones left out; places are characters of the normalised text."""
    listed = [{"rule": i, "pattern": p, "keyword": k, "label": label, "weight": w}
              for i, (p, k, label, w) in enumerate(rules())]
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<rule:int,pattern:string,"
                        "keyword:string,label:string,weight:double>>")

    def places(rule: Column) -> Column:
        """Each match; what stands between the matches gives their places."""
        matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        steps = F.zip_with(matches, F.split(words, rule["pattern"]), lambda m, gap: F.struct(
            F.length(gap).alias("gap"), F.length(m).alias("size")))

        def step(at: Column, s: Column) -> Column:
            start = at["state"] + s["gap"]
            return F.struct((start + s["size"]).alias("state"), F.array_append(at["kept"], F.struct(
                start.alias("start"), (start + s["size"]).alias("end"), rule["rule"].alias("rule"),
                rule["label"].alias("label"), rule["weight"].alias("weight"))).alias("kept"))

        # The text behind the last match stands without one.
        return _collect(F.filter(steps, lambda s: s["size"].isNotNull()), F.lit(1), step)

    def unless_within(at: Column, d: Column) -> Column:
        return F.when(d["of"]["end"] > at["state"], F.struct(
            d["of"]["end"].alias("state"), F.array_append(at["kept"], d["of"]).alias("kept"))).otherwise(at)

    found = F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), places))
    order = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("until"), d["rule"].alias("rule"), d.alias("of"))))
    return _collect(order, F.lit(0), unless_within)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with license_words (normalised, null without a gate) and detections.

    Null and empty texts have none. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("license_words", F.when(body.rlike(_GATE), normalised(body))).withColumn(
        "detections", F.when(F.col("license_words").isNotNull(), detections(F.col("license_words"))))


def run_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    words, found = F.col("license_words"), F.col("detections")
    spelt = {" " + p.replace(" ", "  ") + " ": label for p, label in PHRASES.items()}
    count = sum(((F.length(words) - F.length(F.replace(words, F.lit(p), F.lit("")))) / len(p) for p in spelt),
                F.lit(0))
    first = F.array_min(F.filter(F.array(*(F.instr(words, p) for p in spelt)), lambda x: x > 0))
    last = F.array_max(F.array(*(F.when(F.instr(words, p) > 0, F.length(words) - F.instr(
        F.reverse(words), p[::-1]) - len(p) + 2) for p in spelt)))
    base = F.filter(F.array(*(F.when(F.instr(words, p) > 0, F.lit(label)) for p, label in spelt.items())),
                    lambda x: x.isNotNull())
    base = F.coalesce(F.array_sort(base), F.array().cast("array<string>"))
    labels = F.coalesce(F.transform(found, lambda d: d["label"]), F.array().cast("array<string>"))
    return scan_licenses(docs).select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")),
                             F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.round(count), F.lit(0)).cast("long").alias("n_base"),
        _words_before(words, first).cast("long").alias("first_word"),
        _words_before(words, last).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, labels)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda d: d["weight"])), F.lit(0.0)).alias("score"))
