"""Lines, licences, toxicity, benchmark leaks, URLs, pages and mixing on rows made up for the tests."""

import random
from collections import defaultdict

from offerlab.llm.contamination import find_leaks
from offerlab.llm.html import extract_main_text, main_text
from offerlab.llm.licenses import find_licenses
from offerlab.llm.lines import drop_recurring_lines
from offerlab.llm.mixture import mix_sources
from offerlab.llm.toxicity import toxicity_scores
from offerlab.llm.urls import CRAWL_RULES, judge_urls

WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("n", "lar", "dex", "mo", "pis", "qua", "vent")]


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


def test_recurring_lines_go_and_copied_documents_stay(documents):
    draw = random.Random(1)
    field = "Posted to the general board of our site by {} on a rainy day with love"  # a made-up byline
    rows = [(i, f"{prose(draw, 30)}\nPage {i} of 90\n\n{prose(draw, 25)}\n{field.format(prose(draw, 2))}") for i in range(40)]
    copy = "\n".join(prose(draw, 20) for _ in range(5))
    rows += [(100 + i, copy) for i in range(30)] + [(200, None), (201, ""), (202, "\n\n")]
    got = {r["doc_id"]: r for r in drop_recurring_lines(documents(rows)).collect()}
    assert len(got) == len(rows)
    for i, text in rows[:40]:
        lines = text.split("\n")
        assert got[i]["text"] == "\n".join([lines[0], "", lines[3]]) and got[i]["n_dropped"] == 2 and got[i]["n_lines"] == 5
    assert all(got[i]["text"] == text and got[i]["n_dropped"] == 0 and got[i]["id"] == "x" for i, text in rows[40:])
    assert drop_recurring_lines(documents([])).count() == 0


def test_copies_count_as_one_document(documents):
    draw = random.Random(11)
    notice = prose(draw, 40)  # longer than any other line around it
    own = lambda: "\n".join(prose(draw, 9) for _ in range(12))
    rows = [(i, f"{own()}\n{notice}") for i in range(30)]
    copied = own()
    rows += [(100 + i, f"{copied}\n{notice}") for i in range(80)]
    near = [prose(draw, 60) for _ in range(8)]
    for i in range(40):  # near copies: one word differs
        words = near[i % 8].split()
        words[draw.randrange(60)] = "other"
        rows.append((200 + i, "\n".join(near[:i % 8] + [" ".join(words)] + near[i % 8 + 1:])))
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(rows)).collect()}
    assert got == {i: text.removesuffix(f"\n{notice}") for i, text in rows}


def plain_templates(rows, min_docs):
    """Lines to drop by a direct reading of the rule, for documents that are no copies of each other."""
    lines = {}
    for i, text in rows:
        for at, line in enumerate(text.split("\n")):
            words = ["<*>" if any(c.isdigit() for c in w) else w for w in line.split()]
            lines[i, at] = words
    place = lambda words, k: (len(words), *words[:3], k, words[k])
    holders, templates = {}, {}
    for (i, at), words in lines.items():
        for k in range(3, len(words)):
            holders.setdefault(place(words, k), set()).add(i)
    for (i, at), words in lines.items():
        form = tuple(w if k < 3 or len(holders[place(words, k)]) >= min_docs else None for k, w in enumerate(words))
        fields, fixed = form.count(None), len(form[3:]) - form.count(None)
        if words and (not fields or fields <= max(1, len(words) // 4) and fields <= fixed):
            templates.setdefault(form, set()).add((i, at))
    return {place for held in templates.values() if len({i for i, _ in held}) >= min_docs for place in held}


def test_line_templates_equal_a_direct_reading_of_the_rule(documents):
    draw = random.Random(8)
    forms = ["This article was written by {}", "Share it on {} or tell {} about it", "Read more", "By {} with {} and {} too", "Sent from my {}"]
    rows = []
    for i in range(60):  # made-up footers between prose
        text = [prose(draw, draw.randrange(4, 30)) for _ in range(6)]
        for form in forms:
            if draw.random() < 0.5:
                text.insert(draw.randrange(6), form.format(*draw.choices(WORDS, k=3)))
        rows.append((i, "\n".join(text)))
    gone = plain_templates(rows, 10)
    want = {i: "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) not in gone) for i, text in rows}
    got = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(rows)).collect()}
    assert got == want and not any("written by" in text or "Read more" in text for text in got.values())


def test_licenses(documents):
    wrapped = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
               "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
               "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
               "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright "
               "notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.")
    rows = [(1, "A story.\nReleased under the MIT License."), (2, wrapped), (3, "We never licensed anything"), (4, None), (5, ""),
            (6, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met: x\nNeither the name of the copyright holder nor the names of its contributors may be "
                "used to endorse or promote products derived from this software without specific prior written permission."),
            (7, "All rights reserved. Licensed under the Apache License, Version 2.0.")]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(documents(rows)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["BSD-3-Clause"], 7: ["All-Rights-Reserved", "Apache-2.0"]}


def test_licence_notices_with_colons_versions_and_wrapped_lines(documents):
    gnu = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.")
    cases = [("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]), ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
             ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
             ("Released under the MIT License\nThis work is in\nthe public domain\nand more", ["CC0-1.0", "MIT"]),
             (gnu.format(":", ",", 3), ["GPL-3.0"]), (gnu.format(";", ";", 2), ["GPL-2.0"]),
             ("They were never released under the MIT License", []), ("Released under\n\nthe MIT License", [])]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(documents([(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_toxicity_separates_held_out_documents(spark, documents):
    draw = random.Random(4)
    insults = ["grumpfish", "zorkhead", "blatherer"]  # made-up insults
    rows, labels = [], []
    for i in range(600):
        words = prose(draw, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                words[draw.randrange(60)] = draw.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    rows += [(1000, None), (1001, ""), (1002, prose(draw, 30000))]
    train = spark.createDataFrame([x for x in labels if x[0] % 5] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity_scores(documents(rows), train).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["predicted"] for i, _ in labels if i % 5 == 0] == [x for i, x in labels if i % 5 == 0]
    assert [got[i]["predicted"] for i in (1000, 1001, 1002)] == [0, 0, 0]
    assert {r["score"] for r in toxicity_scores(documents(rows[:3]), train.limit(0)).collect()} == {0.0}


def test_benchmark_leaks(spark, documents):
    draw = random.Random(5)
    items = [(i, prose(draw, 20 + i)) for i in range(30)] + [(90, None), (91, ""), (92, "ban kolar")]
    edited = items[29][1].split()
    edited[2] = "other"  # two or three of 45 shingles differ on each side
    broken = items[20][1].split()
    broken[8] = broken[20] = broken[30] = "other"
    rows = [(1, f"{prose(draw, 300)} {items[3][1].upper()}! {prose(draw, 50)}"), (2, prose(draw, 5000)), (3, None), (4, ""),
            (5, f"so: {' '.join(edited)}"), (6, " ".join(broken)), (7, f"{items[4][1]}\n{items[5][1]}"), (8, "ban kolar")]
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 2), r["first_word"]) for r in found.collect()}
    assert got == {(1, 3): (1.0, 300), (5, 29): (round(42 / 48, 2), 1), (7, 4): (1.0, 0), (7, 5): (1.0, 24)}


def test_benchmark_leaks_of_short_documents_and_repeated_ids(spark, documents):
    draw = random.Random(12)
    texts = [prose(draw, 30) for _ in range(5)]
    items = list(zip([1, 1, None, None, 2], texts)) + [(2, texts[4])]
    rows = [(i, f"{prose(draw, 9)} {text}") for i, text in enumerate(texts)]
    rows += [(10, texts[0].rsplit(" ", 1)[0]), (11, texts[1].rsplit(" ", 9)[0])]
    found = find_leaks(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted((r["doc_id"], r["item_id"], round(r["similarity"], 3), r["first_word"], r["n_words"]) for r in found)
    assert got == [(0, 1, 1.0, 9, 30), (1, 1, 1.0, 9, 30), (2, None, 1.0, 9, 30), (3, None, 1.0, 9, 30), (4, 2, 1.0, 9, 30),
                   (10, 1, round(25 / 26, 3), 0, 29)]


def test_url_rules(spark):
    cases = {"https://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://a.example.com/en/#x": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"), "http://x.net/es/9": ("x.net", "/es/9", "net/es/", "block"),
             "http://x.net/en?u=http://y.com/": ("x.net", "/en", None, "allow"), "http://example.com": ("example.com", "", None, "allow"),
             "example.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = [(i, url) for i, url in enumerate(cases)] + [(0, next(iter(cases)))]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    got = sorted(tuple(r) for r in judge_urls(pages, rules).collect())
    assert got == sorted((i, *cases[url]) for i, url in rows)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_main_text(spark):
    pages = {
        "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two  <b>th</b>ree<aside>ad</aside><p>4</p>"
        "<div class='comments'>me too</div></article><footer>f</footer>": "A & B one two three 4",
        "<div class=menu><a>x</a></div><h2>T</h2><p>Some long text of a page.</p><p>End.</p><script>var a='<p>';</script>"
        "<form>mail</form>": "T Some long text of a page. End.",
        "<nav>never closed <p>text": "never closed text", "plain &lt;b&gt;": "plain <b>", "": "", None: "", "<p title='a>b'>x</p>": "x"}
    rows = [(i, html, "old") for i, html in enumerate(pages)]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in
           extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got == {i: (text, len(text)) for i, text in enumerate(pages.values())}


def test_main_text_goes_on_across_single_adverts():
    parts = ["<h1>T</h1>", "<p>A a.</p>", "<p>B b.</p>", "<div class=advert>x</div>", "<p>C is the longest one of all.</p>", "<p>D d d.</p>",
             "<p>E.</p>"]
    assert main_text("".join(parts)) == "T A a. B b. C is the longest one of all. D d d. E."
    assert main_text("<p>Far off.</p>" + parts[3] * 3 + "".join(parts)) == "T A a. B b. C is the longest one of all. D d d. E."


def test_main_text_outside_and_inside_articles():
    text = "".join(f"<p>{'Some long text. ' * 5}</p>" for _ in range(4))
    want = " ".join(["Some long text."] * 20)
    assert main_text(f"<div>{text}</div><article>A teaser</article>") == want
    links = "<p><a>see also</a></p>" * 3
    assert main_text(f"<p>Hi.</p><article><h1><a>T</a></h1><p>Start.</p>{links}{text}{links}</article>") == f"T Start. see also see also see also {want}"


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, draw.randint(0, 40)), draw.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)] + [(9000, None, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r.asDict() for r in mix_sources(df, [5, 2, 1], 1.5).collect()]
    assert sorted(map(str, got)) == sorted(str(r.asDict()) for r in mix_sources(df.repartition(9), [5, 2, 1], 1.5).collect())
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["copies"] in (0, 1, 2) and r["taken"] == r["copies"] * r["size"]
    assert size == {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in size}
    weights = dict(zip(["a", "b", "c", "z", None], [5, 2, 1, 5, 2]))
    open_ = {s for s in weights if target[s] < 2 * size[s] - 1e-6}
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert len({round(target[s] / weights[s], 6) for s in open_}) == 1
    assert all(abs(taken[s] - target[s]) <= 20 for s in weights)
    assert mix_sources(df.limit(0), [5, 2, 1], 1.5).count() == 0


def test_licence_declarations_names_and_expressions(documents):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n3. Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products "
           "derived from\n   this software without specific prior written permission.")
    apache = ("Licensed to the Apache Software Foundation (ASF) under one\nor more contributor license agreements.  The ASF licenses this "
              "file\nto you under the Apache License, Version 2.0 (the\n\"License\"); you may not use this file except in compliance\n"
              "with the License.  You may obtain a copy of the License at\n\n  http://www.apache.org/licenses/LICENSE-2.0")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
           "that the above\ncopyright notice and this permission notice appear in all copies.")
    cases = [
        ("This project is licensed under the terms of the MIT license.", ["MIT"]), (apache, ["Apache-2.0"]), (isc, ["ISC"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("MIT License\n\nCopyright (c) 2020 Someone", ["MIT"]), ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
        ("SPDX-License-Identifier: ISC", ["ISC"]), ("// SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: (GPL-2.0-or-later AND MIT)", ["GPL-2.0", "MIT"]), ("License: MIT", ["MIT"]),
        ("Dual licensed under the MIT license or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
        (bsd.format("Example Widgets Inc."), ["BSD-3-Clause"]), (bsd.format("the University of Somewhere"), ["BSD-3-Clause"]),
        ("Licensed under the MIT Licence - see the LICENSE file for details.", ["MIT"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]), ("He went to MIT.\nMIT", []),
        ("word " * 200_000 + "end.\nReleased under the MIT License.", ["MIT"])]
    got = {r["doc_id"]: r["licenses"] for r in find_licenses(documents([(i, text) for i, (text, _) in enumerate(cases)])).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}
    assert find_licenses(documents([(1, "x")]).limit(0)).count() == 0


def test_main_text_of_wrapped_pages():
    para = f"<p>{'Some long text of it. ' * 10}</p>"
    text = " ".join(["Some long text of it."] * 10)
    cases = {
        f"<form id=page><nav><a>x</a></nav><h1>T</h1>{para}<footer>f</footer></form>": f"T {text}",
        f"<header>Site</header><div class=content-sidebar-wrap>{para}<div class=sidebar>side</div></div>": text,
        f"<form><div class=content-sidebar-wrap>{para}</div></form>": text,
        f"<article class='post comments-open'>{para}<div class=comments>{para * 9}</div></article>": text,
        f"<article><h1>T</h1><section class=social-policy>{para}</section>{para}</article>": f"T {text} {text}",
        f"<article>{para}</article><article>{para}<p>End.</p></article>": f"{text} {text} End.",
        f"<div>Home</div><div>News</div><div>Sport</div><h1>T</h1>{para}": f"T {text}",
        "<nav>a</nav><div class=ad>Buy this.</div><article></article><footer>f</footer>": "",
        f"<article><h1>T</h1><div class=ad>{para}</div></article>": "T",
        f"<article>{para * 5000}</article>": " ".join([text] * 5000)}
    assert [main_text(html) for html in cases] == list(cases.values())


def test_distribution_cuts_link_lists_at_the_ends_of_an_article():
    links, para = "<p><a>see also</a></p>" * 3, f"<p>{'Some long text. ' * 5}</p>"
    text = " ".join(["Some long text."] * 5)
    assert main_text(f"<article>{links}<h1><a>T</a></h1>{para}{links}{para}{links}</article>") == (
        f"T {text} see also see also see also {text}")


def test_main_text_of_an_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
