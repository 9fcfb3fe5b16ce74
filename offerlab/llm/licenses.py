"""Licence recognition from known licence sentences and their order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.llm.store import corpus_table

#: wording of the GNU notices, which part the version from the terms by a semicolon or a comma
GNU_TERMS = "you can redistribute it and or modify it under the terms of {} as published by the free software foundation"
GNU_LATER = "either version {} of the license or at your option any later version"
GNU_LICENSES = [("gpl", "the gnu general public license"), ("lgpl", "the gnu lesser general public license"),
                ("agpl", "the gnu affero general public license")]

#: identifier and normalised wording (lower case, digits kept, one space for anything else) of known licence sentences;
#: a star stands for the name of a person or company, up to twelve words
SENTENCES = [
    ("apache-use", "you may not use this file except in compliance with the license"),
    ("apache-copy", "you may obtain a copy of the license at"),
    ("mpl-name", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc0-name", "this work is in the public domain"), ("cc0-name", "this work is dedicated to the public domain"),
    ("unlicense-name", "this is free and unencumbered software released into the public domain"),
    ("grant-isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("grant-isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
                  "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("grant-mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"),
    ("keep-notice", "the above copyright notice and this permission notice shall be included in all copies or "
                    "substantial portions of the software"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    *[("bsd-no-endorse", f"neither the {names} of * nor the names of {whose} contributors may be used to endorse or promote "
                         "products derived from this software without specific prior written permission")
      for names in ("name", "names") for whose in ("its", "their", "any")],
    ("reserved", "all rights reserved"),
    *[(f"{key}-terms", GNU_TERMS.format(name)) for key, name in GNU_LICENSES],
    *[(f"later-{v[0]}", GNU_LATER.format(v)) for v in ("2", "2 1", "3")],
    *[(name, f"{GNU_TERMS.format(GNU_LICENSES[k][1])} {GNU_LATER.format(v)}") for name, k, v in
      [("gpl2-name", 0, "2"), ("gpl3-name", 0, "3"), ("lgpl-name", 1, "2 1"), ("lgpl-name", 1, "3"), ("agpl-name", 2, "3")]],
    *[(f"gpl{v}-name", GNU_TERMS.format(terms)) for v in "23" for terms in
      (f"the gnu general public license version {v}", f"version {v} of the gnu general public license")],
]


def gnu_names(key: str, title: str, versions: list[str]) -> list[str]:
    """Ways to name versions of a GNU licence."""
    return [f"{gnu}{key}{v}" for gnu in ("", "gnu ") for n in versions for v in (f" {n}", f"v{n}", f" v{n}", f" version {n}")] + [
        f"gnu {title} license{v}" for n in versions for v in (f" {n}", f" v{n}", f" version {n}")]


#: Creative Commons licences: code, title and kind of terms
CREATIVE_COMMONS = [
    ("by", "attribution", "permissive"), ("by sa", "attribution sharealike", "copyleft"),
    ("by nd", "attribution noderivatives", "no-derivatives"), ("by nc", "attribution noncommercial", "non-commercial"),
    ("by nc sa", "attribution noncommercial sharealike", "non-commercial"),
    ("by nc nd", "attribution noncommercial noderivatives", "non-commercial")]
CC_VERSIONS = ["4 0", "3 0", "2 5", "2 0"]

#: sentence identifier of a declared licence and its names, without a last word "license"
NAMES = {
    "mit-name": ["mit", "expat"], "isc-name": ["isc"], "unlicense-name": ["unlicense"], "zlib-name": ["zlib"],
    "bsd2-name": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"],
    "bsd3-name": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "apache-name": ["apache 2 0", "apache 2", "apache license 2 0", "apache license v2 0", "apache license version 2 0",
                    "apache software license version 2 0"],
    "gpl2-name": gnu_names("gpl", "general public", ["2", "2 0"]), "gpl3-name": gnu_names("gpl", "general public", ["3", "3 0"]),
    "lgpl-name": gnu_names("lgpl", "lesser general public", ["2 1", "3", "3 0"]),
    "agpl-name": gnu_names("agpl", "affero general public", ["3", "3 0"]),
    "mpl-name": ["mpl 2 0", "mozilla public license 2 0", "mozilla public license v 2 0", "mozilla public license version 2 0"],
    "cc0-name": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero", "creative commons zero v1 0 universal"],
    **{f"cc-{code.replace(' ', '-')}-{v.replace(' ', '.')}-name":
       [f"cc {code} {v}", *[f"creative commons {title}{v}{area}" for area in (" international", " unported", "", " generic")
                            for title in (f"{name} ", f"{name.replace('share', 'share ').replace('non', 'non ')} ")]]
       for code, name, _ in CREATIVE_COMMONS for v in CC_VERSIONS},
}

#: what may stand before the names of the licences in a declaration
DECLARES = (r"(?:(?:(?:this|the|all|our)(?: [a-z]+){1,3} (?:is|are) )?(?:dual |also )?"
            r"(?:licensed|released|distributed|published|provided|made available|available)(?: to you)? under |"
            r"(?:[a-z]+ ){1,4}licenses this (?:file|work|software|project) to you under |(?:spdx )?license identifier |license )"
            r"(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?")
#: what may follow a licence's name: later versions, exceptions, a date and where to read it
LATER = r"(?: only| or (?:at your option )?(?:any )?later(?: version)?)?"
AFTER = r"(?: with(?: [a-z0-9]+){1,6})?(?: the license)?(?: see(?: [a-z0-9]+){1,12})?"
DATE = r"(?: (?:[0-9]{1,2} )?[a-z]{3,9} [0-9]{4})?"
BETWEEN = r" (?:and or|or|and) (?:the |an? )?"

#: licence, kind of terms and the sentence identifiers it needs, in this order; earlier rules use up their sentences
RULES = [
    ("MIT", "permissive", ["grant-mit", "keep-notice"]), ("BSD-3-Clause", "permissive", ["bsd-grant", "bsd-no-endorse"]),
    ("BSD-3-Clause", "permissive", ["bsd3-name", "bsd-grant"]), ("BSD-2-Clause", "permissive", ["bsd-grant"]),
    ("Apache-2.0", "permissive", ["apache-name", "apache-use", "apache-copy"]),
    ("Apache-2.0", "permissive", ["apache-name"]), ("MIT", "permissive", ["mit-name"]),
    ("ISC", "permissive", ["grant-isc"]), ("ISC", "permissive", ["isc-name"]), ("Zlib", "permissive", ["zlib-name"]),
    ("BSD-3-Clause", "permissive", ["bsd3-name"]), ("BSD-2-Clause", "permissive", ["bsd2-name"]),
    ("Unlicense", "permissive", ["unlicense-name"]),
    ("GPL-3.0", "copyleft", ["gpl-terms", "later-3"]), ("GPL-2.0", "copyleft", ["gpl-terms", "later-2"]),
    ("LGPL", "copyleft", ["lgpl-terms"]), ("AGPL-3.0", "copyleft", ["agpl-terms", "later-3"]),
    ("GPL-3.0", "copyleft", ["gpl3-name"]), ("GPL-2.0", "copyleft", ["gpl2-name"]), ("LGPL", "copyleft", ["lgpl-name"]),
    ("AGPL-3.0", "copyleft", ["agpl-name"]), ("MPL-2.0", "copyleft", ["mpl-name"]), ("CC0-1.0", "permissive", ["cc0-name"]),
    *[(f"CC-{code.replace(' ', '-').upper()}-{v.replace(' ', '.')}", kind,
       [f"cc-{code.replace(' ', '-')}-{v.replace(' ', '.')}-name"]) for code, _, kind in CREATIVE_COMMONS for v in CC_VERSIONS],
    ("All-Rights-Reserved", "proprietary", ["reserved"]),
]


def any_of(wordings: Iterable[str]) -> str:
    """Pattern of any of the wordings, longest first."""
    return "(?:" + "|".join(sorted(set(wordings), key=lambda w: (-len(w), w))) + ")"


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: list[tuple[str, str]] = SENTENCES, names: dict[str, list[str]] = NAMES,
                  rules: list[tuple[str, str, list[str]]] = RULES) -> DataFrame:
    """Licences stated in each document.

    Returns one row per input row: id, sentence_ids (known licence sentences in text
    order), licenses and kinds (distinct, sorted). A sentence begins and ends at a line end
    or at ``.``, ``;``, ``:``, ``!`` or ``?`` before white space, and may be wrapped over the
    lines of a paragraph. A sentence may also declare licences by ``names``, several joined
    by "or" or "and", and so may a heading of a name and the word "license". A rule fits if its sentences occur in its order, with other known
    ones between them at most. Null and empty texts have empty lists.
    """
    known = F.create_map(*[F.lit(x) for name, words in sentences if "*" not in words for x in (words, name)])
    named = F.create_map(*[F.lit(x) for name, all_names in names.items() for words in dict.fromkeys(all_names) for x in (words, name)])
    # a blank line ends a sentence for certain, a single line end may lie within one
    ends = r"(?<=[.;:!?])(?<!license(?:-identifier)?:)(?<!license,? v\.)(?<!\b(?:inc|ltd|co|corp)\.)\s+"
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), ends, "\n\n"), r"[^a-z0-9\n]+", " ")
    plain = F.replace(plain, F.lit("licence"), F.lit("license"))
    someone = "[a-z0-9]+(?: [a-z0-9]+){0,11}?"
    name = any_of(words for all_names in names.values() for words in all_names)
    declared = f"{DECLARES}{name}(?: license)?{LATER}(?:{BETWEEN}{name}(?: license)?{LATER})*{AFTER}"
    heading = f"(?:{name} license|{any_of(w for all_names in names.values() for w in all_names if 'license' in w)}){DATE}"
    wordings = "|".join([any_of(words.replace("*", someone) for _, words in sentences), declared, heading])
    pattern = "(?m)^ ?(" + wordings.replace(" ", r"(?: ?\n ?| )") + ") ?$"

    def identifiers(sentence: Column) -> Column:
        fixed = F.coalesce(F.element_at(known, sentence), *[F.when(F.regexp_like(sentence, F.lit(f"^{words.replace('*', someone)}$")), name)
                                                            for name, words in sentences if "*" in words])
        plain_names = F.regexp_replace(F.regexp_replace(sentence, f"^{DECLARES}(?={name})", ""), f"(?<={name}|license|only|later|version){AFTER}$", "")
        pieces = F.split(plain_names, BETWEEN + "(?!(?:at your option )?(?:any )?later)")
        ids = F.transform(pieces, lambda p: F.element_at(named, F.regexp_extract(p, f"^({name})(?: license)?{LATER}{DATE}$", 1)))
        return F.when(fixed.isNotNull(), F.array(fixed)).otherwise(F.filter(ids, lambda i: i.isNotNull()))

    found = (docs.select(F.col(id_col), F.regexp_extract_all(plain, F.lit(pattern), F.lit(1)).alias("wordings"))
             .select(id_col, F.flatten(F.transform("wordings", lambda s: identifiers(F.regexp_replace(s, r"\s+", " ")))).alias("sentence_ids")))
    deck = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(kind).alias("kind"),
                              F.lit(r"(?<!\S)" + "(.* )??".join(f"{i} " for i in needs)).alias("pattern")) for name, kind, needs in rules])

    def apply(state, rule):
        hit = F.regexp_like(state["rest"], rule["pattern"])
        return F.struct(F.when(hit, F.regexp_replace(state["rest"], rule["pattern"], F.lit(" "))).otherwise(state["rest"])
                        .alias("rest"),
                        F.when(hit, F.array_append(state["hits"], F.struct(rule["license"], rule["kind"])))
                        .otherwise(state["hits"]).alias("hits"))

    none = F.array().cast("array<struct<license:string,kind:string>>")
    start = F.struct(F.concat(F.array_join("sentence_ids", " "), F.lit(" ")).alias("rest"), none.alias("hits"))
    hits = F.when(F.size("sentence_ids") > 0, F.aggregate(deck, start, apply, lambda s: s["hits"])).otherwise(none)
    return (found.withColumn("hits", hits)
            .select(id_col, "sentence_ids", F.array_sort(F.array_distinct("hits.license")).alias("licenses"),
                    F.array_sort(F.array_distinct("hits.kind")).alias("kinds")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document of the corpus."""
    return find_licenses(corpus_table(spark, tables_dir, "documents"))
