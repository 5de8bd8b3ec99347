"""Detect licence statements in texts with ordered signature rules.

Texts are first brought to words in lower case with one space around each, so
that rules needn't care for punctuation or line breaks.  A keyword test then
picks the few texts, and for these the few rules, that can match at all.
Where found passages overlap, a passage that lies inside one of a rule of
higher priority is dropped: "cc by" says nothing within "cc by nc 4 0".

All of it is made of built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The one letter beyond ASCII that is an ASCII letter in lower case, and one of its kind that isn't.
KELVIN_SIGN, KAPPA = "\u212a", "\u03ba"

#: Phrases that always count, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword that a text must hold, and how the licence is named, in words of lower case.
LICENSES = [
    ("agpl-3", "affero", r"gnu affero general public license(?: v| version)? ?3"),
    ("lgpl-3", "lesser", r"gnu lesser general public license(?: v| version)? ?3"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license(?: v| version)? ?2(?: 1)?"),
    ("gpl-3", "general public", r"gnu general public license(?: v| version)? ?3"),
    ("gpl-2", "general public", r"gnu general public license(?: v| version)? ?2"),
    ("gpl-3", "gpl", r"gplv?(?: v| version)? ?3"),
    ("gpl-2", "gpl", r"gplv?(?: v| version)? ?2"),
    ("gfdl", "free documentation", r"gnu free documentation license"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version)? 1 1"),
    ("apache-2", "apache", r"apache(?: software)? license(?: version)? 2"),
    ("mit", "mit", r"(?:mit|x11|expat)(?: x11)? license"),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original) bsd license"),
    ("bsd-3-clause", "bsd", r"(?:3 clause|new|modified|revised) bsd license"),
    ("bsd-2-clause", "bsd", r"(?:2 clause|simplified|freebsd) bsd license"),
    ("mpl-2", "mozilla", r"mozilla public license(?: v| version)? ?2"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: v| version)? ?1 1"),
    ("epl-2", "eclipse", r"eclipse public license(?: v| version)? ?2"),
    ("epl-1", "eclipse", r"eclipse public license(?: v| version)? ?1"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: v| version)? ?1 2"),
    ("cddl-1", "common development", r"common development and distribution license"),
    ("artistic-2", "artistic", r"artistic license(?: version)? 2"),
    ("boost-1", "boost", r"boost software license"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("psf-2", "python software", r"python software foundation license"),
    ("ofl-1.1", "open font", r"sil open font license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl-1", "open database", r"open database license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
]

#: How a licence is granted by its name, from the clearest statement to the bare name: pattern around the name, and weight.
FORMS = [
    (r"permission is granted to copy distribute and or modify this \w+ under the terms of (?:the |a )?{}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published|provided) under the terms (?:and conditions )?of (?:the |a )?{}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |a |an )?{}", 1.0),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the |a )?{}", 0.9),
    (r"under (?:the |a )?{}", 0.8),
    (r"{}", 0.5),
]

#: Label and standard identifier, as it stands after "SPDX-License-Identifier:".
IDENTIFIERS = [
    ("agpl-3", r"agpl 3 0"),
    ("lgpl-3", r"lgpl 3 0"),
    ("lgpl-2.1", r"lgpl 2 1"),
    ("lgpl-2", r"lgpl 2 0"),
    ("gpl-3", r"gpl 3 0"),
    ("gpl-2", r"gpl 2 0"),
    ("gfdl", r"gfdl 1 [1-3]"),
    ("apache-1.1", r"apache 1 1"),
    ("apache-2", r"apache 2 0"),
    ("mit-0", r"mit 0"),
    ("mit", r"mit"),
    ("bsd-4-clause", r"bsd 4 clause"),
    ("bsd-3-clause", r"bsd 3 clause"),
    ("bsd-2-clause", r"bsd 2 clause"),
    ("0bsd", r"0bsd"),
    ("mpl-2", r"mpl 2 0"),
    ("mpl-1.1", r"mpl 1 1"),
    ("epl-2", r"epl 2 0"),
    ("epl-1", r"epl 1 0"),
    ("eupl-1.2", r"eupl 1 2"),
    ("cddl-1", r"cddl 1 [01]"),
    ("artistic-2", r"artistic 2 0"),
    ("boost-1", r"bsl 1 0"),
    ("isc", r"isc"),
    ("zlib", r"zlib"),
    ("psf-2", r"(?:psf|python) 2 0"),
    ("ofl-1.1", r"ofl 1 1"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("odbl-1", r"odbl 1 0"),
    ("cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", r"cc by sa [1-4] [05]"),
    ("cc-by", r"cc by [1-4] [05]"),
]

#: Label, keyword and wording of file headers and of the licences themselves; of two that overlap the first says more.
WORDINGS = [
    ("agpl-3", "affero", r"gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-3", "lesser", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-2", "library general", r"gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-2", "general public", r"gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("agpl-3", "affero", r"gnu affero general public license version 3 19 november 2007"),
    ("lgpl-3", "lesser", r"gnu lesser general public license version 3 29 june 2007"),
    ("gpl-3", "general public", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2", "general public", r"gnu general public license version 2 june 1991"),
    ("boost-1", "accompanying documentation", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "redistribution and use", r"redistribution and use in source and binary forms .{1,900}? all advertising materials mentioning features .{1,900}? (?:neither the name|the name) .{1,300}? derived from this software"),
    ("bsd-3-clause", "redistribution and use", r"redistribution and use in source and binary forms .{1,900}? (?:neither the name|the name) .{1,300}? derived from this software"),
    ("bsd-2-clause", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public license v 2"),
    ("cc0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
]

#: Words of which a text must hold one before any rule is tried.
GATE = ["licen", "cc by", "cc0", "gpl", "creative commons", "wtfpl", "hereby granted", "redistribution and use", "altered source", "unencumbered", "waived all"]


@dataclass(frozen=True)
class Signature:
    """A rule: of two found passages, one inside the other, that of the lower `rank` stays."""

    rank: int
    label: str
    keyword: str
    pattern: str
    weight: float


def signatures() -> list[Signature]:
    """Licence wordings, then identifiers, then every form of every licence's name, from the clearest to the barest."""
    rules = [(label, word, text, 1.0) for label, word, text in WORDINGS]
    rules += [(label, "spdx license", f"spdx license identifier {name}", 1.0) for label, name in IDENTIFIERS]
    rules += [(label, word, form.format(f"(?:{name})"), weight) for form, weight in FORMS for label, word, name in LICENSES]
    return [Signature(i, label, word, f" {pattern}(?= )", weight) for i, (label, word, pattern, weight) in enumerate(rules)]


def as_words(text: Column) -> Column:
    """The text's words in lower case, each with a space before and after; two spaces if it has none."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit(KAPPA)))
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" ")), F.lit(" "))


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def found_passages(words: Column, rules: list[Signature]) -> Column:
    """An array of the passages that the rules find: start, end, rank, label, weight."""
    table = F.array(*[F.struct(F.lit(r.rank).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"), F.lit(r.weight).alias("weight")) for r in rules])
    empty = F.array().cast("array<struct<start:int,end:int,rank:int,label:string,weight:double>>")

    def places(rule: Column) -> Column:
        hits = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        steps = F.arrays_zip(F.split(words, rule["pattern"]).alias("gap"), hits.alias("hit"))
        start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + F.length(x["gap"])
            end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
            one = F.struct(begin.alias("start"), end.alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["weight"].alias("weight"))
            return F.struct(end.alias("at"), F.when(x["hit"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(one))).alias("found"))

        return F.when(F.size(hits) > 0, F.aggregate(steps, start, step, lambda done: done["found"])).otherwise(empty)

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), places))


def without_contained(passages: Column) -> Column:
    """The passages that lie in no passage of a lower rank."""
    return F.filter(passages, lambda x: ~F.exists(passages, lambda y: (y["rank"] < x["rank"]) & (y["start"] <= x["start"]) & (y["end"] >= x["end"])))


def scan_licenses(df: DataFrame, text: str = "text", keep: list[str] | None = None, base: dict[str, str] | None = None, rules: list[Signature] | None = None) -> DataFrame:
    """Licence statements of each whole text, beside the columns `keep` (by default all).

    `n_words`: the text's words.  `n_base`, `first_word`, `last_word`: the
    places of the phrases `base`, and the first word of the first and of the
    last one.  `base_labels`: the labels of these; `labels`: also those of the
    rules; both sorted arrays.  `score`: how clearly a licence is stated, 0 to
    1.  Null and empty texts have no words and no labels.  Rows stay as they
    are; columns of df named like the new ones are replaced.
    """
    base = BASE_PHRASES if base is None else base
    keep = df.columns if keep is None else keep
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    words = F.col("__words")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in base.items():
        whole = f" {phrase} "
        here = F.contains(words, F.lit(whole))
        counts.append(F.when(here, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(here, spaces(F.substr(words, F.lit(1), F.instr(words, whole) - 1))))
        back = F.reverse(words)
        after = spaces(F.substr(back, F.lit(1), F.instr(back, whole[::-1]) - 1))
        lasts.append(F.when(here, spaces(words) - 1 - len(phrase.split(" ")) - after))
        labels.append(F.when(here, F.lit(label)))
    gate = F.lit(False)
    for word in GATE:
        gate = gate | F.contains(words, F.lit(word))
    pair = lambda f, columns: f(*columns) if len(columns) > 1 else columns[0]
    # The words and passages are columns of their own, so that each is made once.
    source = df.select(*[df[f"`{c}`"] for c in keep if c.lower() not in new], as_words(df[f"`{text}`"]).alias("__words"))
    found = source.withColumn("__found", F.when(gate, found_passages(words, signatures() if rules is None else rules)))
    kept = found.withColumn("__kept", F.when(F.size("__found") > 0, without_contained(F.col("__found"))))
    base_labels = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    by_rules = F.coalesce(F.transform("__kept", lambda x: x["label"]), F.array().cast("array<string>"))
    weight = F.coalesce(F.array_max(F.transform("__kept", lambda x: x["weight"])), F.lit(0.0))
    made = {
        "n_words": F.when(words == "  ", 0).otherwise(spaces(words) - 1).cast("long"),
        "n_base": sum(counts[1:], counts[0]).cast("long"),
        "first_word": pair(F.least, firsts),
        "last_word": pair(F.greatest, lasts),
        "base_labels": base_labels,
        "labels": F.array_sort(F.array_distinct(F.concat(base_labels, by_rules))),
        "score": F.greatest(weight, F.when(F.size(base_labels) > 0, 0.8).otherwise(0.0)),
    }
    return kept.select(*[F.col(f"`{c}`") for c in source.columns[:-1]], *[made[n].alias(n) for n in new])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of each document, with the labels as comma-joined lists."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
