"""Licence notices in texts, found by ordered signature rules.

A text is reduced to its words. Rules whose keywords it has run their regular
expression; of overlapping detections, one that lies inside another of the
same or a higher priority gives way. All of it is Spark SQL expressions over
single rows: no shuffle and no Python.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

#: Label, keyword that the text must have, and the licence's name as words.
LICENCES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("apache-1.1", "apache", "apache (?:software )?(?:license |licence )?(?:version |v ?)?1 1"),
    ("apache-2", "apache", "apache (?:software )?(?:license |licence )?(?:version |v ?)?2(?: 0)?"),
    ("gpl-1", "general", "(?:gnu )?general public (?:license|licence) (?:version |v ?)?1(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public (?:license|licence) (?:version |v ?)?2(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public (?:license|licence) (?:version |v ?)?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public (?:license|licence) (?:version |v ?)?2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public (?:license|licence) (?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl-3", "affero", "(?:gnu )?affero general public (?:license|licence)(?: version 3| v3| 3)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version 3| ?v?3)?(?: 0)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation (?:license|licence)(?: version 1 3)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero", "zero clause bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("mpl-1.1", "mozilla", "mozilla public (?:license|licence) (?:version |v ?)?1 1"),
    ("mpl-2", "mozilla", "mozilla public (?:license|licence) (?:version |v ?)?2(?: 0)?"),
    ("mpl-2", "mpl", "mpl ?(?:version |v ?)?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public (?:license|licence) (?:version |v ?)?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public (?:license|licence) (?:version |v ?)?2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution (?:license|licence)(?: version 1 0| v 1 0)?"),
    ("cddl-1", "distribution", "common development and distribution (?:license|licence)(?: version 1 0)?"),
    ("eupl-1.2", "union", "european union public (?:license|licence)(?: version 1 2)?"),
    ("artistic-2", "artistic", "artistic (?:license |licence )?(?:version )?2(?: 0)?"),
    ("bsl-1", "boost", "boost software (?:license|licence)(?: version 1 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] 0)?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] 0)?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] 0)?"),
    ("odbl-1", "database", "open (?:data commons )?(?:open )?database (?:license|licence)(?: v1 0)?"),
    ("ofl-1.1", "font", "(?:sil )?open font (?:license|licence)(?: version 1 1)?"),
    ("psf-2", "python", "python software foundation(?: license| licence)?(?: version 2)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("ms-pl", "microsoft", "microsoft public"),
]
#: How notices are worded around a licence's name, surest first: beginnings of
#: words of which the text must have one, the pattern, and its score. Patterns
#: run over words joined by single spaces.
WORDINGS = [
    (["spdx"], "spdx (?:license|licence) identifier {}(?: only| or later)?", 1.0),
    (["under"], "(?:licensed|licenced|released|distributed|published|available|made available) under (?:the |a )?(?:terms of the )?{}(?: license| licence)?", 0.95),
    (["under"], "under (?:the |a )?(?:terms of the )?{}(?: license| licence)?", 0.9),
    (["subject", "governed", "covered"], "(?:subject to|governed by|covered by) (?:the |a )?(?:terms of the )?{}(?: license| licence)?", 0.85),
    (["licen"], "(?:license|licence|licensed|licenced) (?:is |as )?(?:the )?{}", 0.8),
    (["licen"], "{} (?:license|licence)", 0.7),
]
#: Grants, conditions, titles and headers by which a licence is known without a
#: wording around its name: priority, label, keyword, pattern and score. Where
#: licences begin alike, what follows decides.
TEXTS = [
    (0, "mit", "hereby", "permission is hereby granted free of charge(?! to any person (?:or organi[sz]ation|obtaining a copy of (?:the font|the unicode|the data)))(?!.{0,500} furnished to do so the software)", 0.95),
    (0, "mit-0", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software(?=.{0,400} furnished to do so the software)", 1.0),
    (0, "bsl-1", "hereby", "permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software", 1.0),
    (0, "ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software", 1.0),
    (0, "isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! the software is provided)", 1.0),
    (0, "0bsd", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?= the software is provided)", 1.0),
    (0, "postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement", 1.0),
    (0, "apache-1.1", "redistribution", "redistribution and use in source and binary forms(?=.{0,900} end user documentation included with the redistribution)", 1.0),
    (0, "bsd-4-clause", "redistribution", "redistribution and use in source and binary forms(?=.{0,900} all advertising materials mentioning)", 1.0),
    (0, "bsd-3-clause", "redistribution", "redistribution and use in source and binary forms(?=.{0,900} endorse or promote products)(?!.{0,900} (?:all advertising materials mentioning|end user documentation included))", 1.0),
    (0, "bsd-2-clause", "redistribution", "redistribution and use in source and binary forms(?!.{0,900} (?:endorse or promote products|all advertising materials mentioning|end user documentation included))", 0.9),
    (0, "zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", 1.0),
    (0, "apache-2", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 1.0),
    (1, "apache-2", "apache", "apache org licenses license 2 0", 0.95),
    (0, "gpl-1", "gnu", "gnu general public license (?:as published by the free software foundation (?:either )?version 1|version 1 february 1989)", 1.0),
    (0, "gpl-2", "gnu", "gnu general public license (?:as published by the free software foundation (?:either )?version 2|version 2 june 1991)", 1.0),
    (0, "gpl-3", "gnu", "gnu general public license (?:as published by the free software foundation (?:either )?version 3|version 3 29 june 2007)", 1.0),
    (0, "lgpl-2.1", "gnu", "gnu lesser general public license (?:as published by the free software foundation (?:either )?version 2 1|version 2 1 february 1999)", 1.0),
    (0, "lgpl-3", "gnu", "gnu lesser general public license (?:as published by the free software foundation (?:either )?version 3|version 3 29 june 2007)", 1.0),
    (0, "agpl-3", "gnu", "gnu affero general public license (?:as published by the free software foundation (?:either )?version 3|version 3 19 november 2007)", 1.0),
    (0, "gfdl-1.3", "gnu", "copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3", 1.0),
    (0, "mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1", 1.0),
    (0, "mpl-2", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0", 1.0),
    (1, "epl-1", "eclipse", "eclipse org legal epl v10", 0.95),
    (1, "epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)", 0.95),
    (1, "edl-1", "eclipse", "eclipse org org documents edl v10", 0.95),
    (0, "cddl-1", "subject", "subject to the terms of the common development and distribution license", 1.0),
    (0, "eupl-1.2", "eupl", "licensed under the eupl version 1 2", 1.0),
    (0, "artistic-2", "establishes", "this license establishes the terms under which a given free software package may be copied", 1.0),
    (0, "unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    (0, "wtfpl", "fuck", "do what the fuck you want to", 0.95),
    (0, "cc0", "waived", "waived all copyright and related or neighbou?ring rights", 1.0),
    (1, "cc0", "creativecommons", "creativecommons org publicdomain zero", 0.95),
    (1, "cc-by", "creativecommons", "creativecommons org licenses by(?! (?:sa|nc|nd))", 0.95),
    (1, "cc-by-sa", "creativecommons", "creativecommons org licenses by sa", 0.95),
    (1, "cc-by-nd", "creativecommons", "creativecommons org licenses by nd", 0.95),
    (1, "cc-by-nc", "creativecommons", "creativecommons org licenses by nc(?! (?:sa|nd))", 0.95),
    (1, "cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa", 0.95),
    (1, "cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd", 0.95),
    (1, "odbl-1", "opendatacommons", "opendatacommons org licenses odbl", 0.95),
    (0, "psf-2", "agreement", "this license agreement is between the python software foundation", 1.0),
    (0, "ms-pl", "governs", "this license governs use of the accompanying software(?!.{0,3000} reciprocal grants)", 0.95),
]
#: Phrases that always count, and their labels.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: Characters of the longest detection, and of the shortest.
_LONGEST, _SHORTEST = 160, 5


def signature_rules() -> list[tuple[int, str, str, list[str], str, float]]:
    """Every wording of every licence, and the licences' own texts: priority
    (lower goes first), label, keyword, words of which one must be there too,
    pattern and score."""
    texts = [(priority, label, f" {keyword}", [" "], f"(?<= ){pattern}(?= )", score) for priority, label, keyword, pattern, score in TEXTS]
    return texts + [
        (priority, label, f" {keyword}", [f" {word}" for word in words], f"(?<= ){wording.format(name)}(?= )", score)
        for priority, (words, wording, score) in enumerate(WORDINGS)
        for label, keyword, name in LICENCES
    ]


def _any(text: Column, words: set[str]) -> Column:
    return reduce(or_, (F.contains(text, F.lit(word)) for word in sorted(words)))


def _words(text: Column) -> Column:
    """Words in text that begins with a space and has one behind each word."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) - 1


def _found(text: Column, pattern: Column, *about: Column) -> Column:
    """Every match of a pattern: its start, minus its end, and what ``about``
    says. Starts add up from the stretches between matches."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, 0)
    sizes = F.zip_with(between, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,behind:int>>").alias("all"))

    def add(done: Column, next_: Column) -> Column:
        start = done["at"] + next_["gap"]
        end = start + next_["size"]
        return F.struct(end.alias("at"), F.array_append(done["all"], F.struct(start.alias("start"), (-end).alias("behind"))).alias("all"))

    places = F.aggregate(F.filter(sizes, lambda s: s["size"].isNotNull()), none, add, lambda done: done["all"])
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), p["behind"].alias("behind"), *about))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every whole text.

    Returns the id column, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (where the first and last of them start,
    else null), ``base_labels``, ``labels`` (those of all rules, both sorted
    and joined by commas), ``score`` (of the surest detection, else 0) and
    ``detections`` (label, score, and where each stands in the text's words
    joined by spaces). One row for each row given; a null or empty text has no
    words and no labels. Other columns are not read.
    """
    text = F.col("low")
    gap = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
    word = gap.replace("[", "[^")
    # no rule can match without its keywords; they are single words, so it doesn't matter what separates them
    named = _any(text, {word for words, _, _ in WORDINGS for word in words}) & _any(text, {keyword for _, keyword, _ in LICENCES})
    possible = named | _any(text, {keyword for _, _, keyword, _, _ in TEXTS}) | text.rlike(f"cc{gap}+by")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, f"{gap}+", " ")), F.lit(" "))
    read = docs.select(F.col(id_column), F.lower(F.coalesce(F.col(text_column), F.lit(""))).alias("low")).select(
        id_column,
        # every word, with what surrounds it, becomes one letter
        F.when(text.rlike(word), F.length(F.regexp_replace(text, f"{gap}*+{word}++{gap}*+", "x"))).otherwise(0).cast("long").alias("n_words"),
        F.when(possible, plain).alias("plain"),
    )

    has = F.col("plain")
    # phrases: how many, and the words before the first and behind the last
    parts = [(F.split(has, F.lit(f"(?<= ){phrase}(?= )"), -1), phrase, label) for phrase, label in PHRASES]
    phrases = F.array(*(
        F.struct(
            F.lit(label).alias("label"),
            (F.size(cut) - 1).alias("n"),
            _words(cut[0]).alias("first"),
            (F.col("n_words") - _words(F.element_at(cut, -1)) - len(phrase.split())).alias("last"),
        )
        for cut, phrase, label in parts
    ))
    kind = "array<struct<priority:int,label:string,keyword:string,words:array<string>,pattern:string,score:double>>"
    names = ("priority", "label", "keyword", "words", "pattern", "score")
    rules = F.from_json(F.lit(json.dumps([dict(zip(names, rule)) for rule in signature_rules()])), kind)
    present = F.filter(rules, lambda r: F.contains(has, r["keyword"]) & F.exists(r["words"], lambda w: F.contains(has, w)))
    matches = F.flatten(F.transform(present, lambda r: _found(has, r["pattern"], r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score"))))
    found = read.select(
        "*",
        F.when(has.isNotNull(), F.filter(phrases, lambda p: p["n"] > 0)).alias("phrases"),
        F.when(has.isNotNull(), F.sort_array(matches)).alias("matches"),
        F.when(has.isNotNull(), F.size(present) * (_LONGEST // _SHORTEST)).alias("near"),
    )

    def stands(match: Column, i: Column) -> Column:
        # what can hold a match starts at most _LONGEST characters before it
        before = F.slice("matches", F.greatest(F.lit(1), i - F.col("near") + 1), F.least(i, F.col("near")))
        return ~F.exists(before, lambda m: (m["behind"] <= match["behind"]) & (m["priority"] <= match["priority"]))

    kept = found.withColumn("detections", F.coalesce(F.filter("matches", stands), F.array()))
    base = F.coalesce(F.col("phrases"), F.array())
    sure = F.when(F.size(base) > 0, 1.0).otherwise(0.0)
    return kept.select(
        id_column,
        "n_words",
        F.aggregate(base, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["last"])).cast("long").alias("last_word"),
        _joined(F.transform(base, lambda p: p["label"])).alias("base_labels"),
        _joined(F.concat(F.transform(base, lambda p: p["label"]), F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.greatest(sure, F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0))).alias("score"),
        F.transform("detections", lambda d: F.struct(d["label"].alias("label"), d["score"].alias("score"), d["start"].alias("start"), (-d["behind"]).alias("end"))).alias("detections"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
