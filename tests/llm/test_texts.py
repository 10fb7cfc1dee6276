"""Licence scan, language and repeated passages on small tables."""

import random
import re

import numpy as np

from corpus_pipeline import keep_known_languages
from tests.llm.made_up import assert_keeps_rows, documents, odd_rows, prose
from wellspring.llm.language import fit_language_model, identify_language
from wellspring.llm.licenses import PHRASES, license_scan, rules, signatures
from wellspring.llm.repeated_passages import least_runs, remove_repeated_passages


def test_phrases_match_plain_search(spark):
    rng = random.Random(5)
    pool = ["mit", "MIT", "license", "License,", "apache", "general", "public", "other", "é", "mit-license", "MITlicense"]
    texts = [rng.choice([" ", "\n"]).join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    for row in license_scan(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].lower())
        want = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert row["n_words"] == len(words)
        assert [(p["word"], p["label"]) for p in row["phrases"]] == sorted(want)


def test_signatures_by_priority():
    found = lambda text: [(label, text[a:b]) for label, a, b, _ in signatures(text)]
    assert found("spdx-license-identifier: apache-2.0 \n") == [("apache-2.0", "spdx-license-identifier: apache-2.0")]
    assert [x[0] for x in found("licensed under the apache license, version 2.0.")] == ["apache-2.0"]
    assert [x[0] for x in found("this work is licensed under the gnu general public license, version 3.")] == ["gpl-3.0"]
    assert [x[0] for x in found("released under the mit license. all rights reserved.")] == ["all-rights-reserved", "mit"]
    assert found("a text about nothing in particular") == []
    assert len(rules()[0]) > 200


def sample(rng, parsed):
    """A text that a parsed regular expression matches, by random choices."""
    out = ""
    for op, value in parsed:
        match str(op):
            case "LITERAL":
                out += chr(value)
            case "ANY":
                out += "x"
            case "IN":
                kind, char = rng.choice(value)
                out += chr(char) if str(kind) == "LITERAL" else " "
            case "BRANCH":
                out += sample(rng, rng.choice(value[1]))
            case "SUBPATTERN":
                out += sample(rng, value[-1])
            case "MAX_REPEAT" | "MIN_REPEAT":
                out += "".join(sample(rng, value[2]) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
    return out


def test_every_match_holds_the_keywords_of_its_rule():
    rng = random.Random(6)
    for rule in rules()[0]:
        matches = [sample(rng, re._parser.parse(rule.pattern.pattern)) for _ in range(60)]
        matches = [text for text in matches if rule.pattern.search(text)]
        assert len(matches) > 10, rule
        for text in matches:
            assert all(any(key in text for key in keys) for keys in rule.keywords), (rule, text)
    for text, label in {
        "gnu free documentation license, version 1.3 license": "gfdl-1.3", "spdx-license-identifier: cpl-1.0": "cpl-1.0", "spdx-license-identifier: busl-1.1": "business-1.1",
        "under the expat license": "mit", "may not be reproduced without prior written permission": "proprietary", "licensed by the mit license": "mit",
    }.items():
        assert label in [x[0] for x in signatures(text)], text


def test_signatures_in_wrapped_notices():
    notices = {
        "redistribution and use in source and binary forms, with or without\nmodification, are permitted": "bsd",
        "redistribute it and/or modify\nit under the terms of the gnu general public license": "gpl",
        "licensed under the gnu general public\nlicense, version 2": "gpl-2.0",
        "neither the name of the owner nor the\nnames of its contributors may be used to endorse or promote": "bsd-3-clause",
    }
    for notice, label in notices.items():
        words = notice.split()
        for gap in (" ", "\n", "  ", "\t", "\r\n", "\n * ", "\n# ", "\n   // ", " */\n/* ", "\n;; ", "\n-- ", "\ndnl ", "\n\n"):
            text = f"x\n\n  y {gap.join(words)}{gap}z"
            at = text.index(words[0])
            found = {x[0]: text[x[1]:x[2]] for x in signatures(text)}
            assert label in found, (text, found)
            assert found[label] in text[at:] and found[label].split()[-1] == words[-1]
    assert [x[0] for x in signatures("written in ruby\n\n## license\n\nmit")] == ["mit"]


def test_signatures_of_headings_and_expressions():
    labels = lambda text: sorted({x[0] for x in signatures(text.lower())})
    for text, found in {
        "                                 Apache License\n                           Version 2.0, January 2004\n": ["apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["gpl-3.0"],
        "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999\n": ["lgpl-2.1"],
        "GNU AFFERO GENERAL PUBLIC LICENSE\n\nVersion 3, 19 November 2007": ["agpl-3.0"],
        "Mozilla Public License Version 2.0\n==================================": ["mpl-2.0"],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "This text is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by-4.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"],
        "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause": ["bsd-3-clause", "gpl-2.0"],
        "SPDX-License-Identifier: (ISC)": ["isc"],
        "We moved from Apache 2.0.52 to Apache 2.4 and kept our fishing license.": [],
        "Ruby has a driving license, version 2 of her life began.": [],
    }.items():
        assert labels(text) == found, (text, labels(text))


def test_scan_of_odd_tables(spark):
    docs = odd_rows(spark)
    got = license_scan(docs)
    assert_keeps_rows(got, docs)
    assert got.filter("size(phrases) + size(signatures) > 0").count() == 0
    assert license_scan(documents(spark, [])).count() == 0


#: Sentences of four languages, made up for the test.
SPEECH = {
    "en": "the house is in the street and we have seen the children with their mother this morning when it was raining",
    "de": "das haus steht in der strasse und wir haben die kinder mit ihrer mutter heute morgen gesehen als es regnete",
    "fr": "la maison est dans la rue et nous avons vu les enfants avec leur mère ce matin quand il pleuvait beaucoup",
    "es": "la casa está en la calle y hemos visto a los niños con su madre esta mañana cuando llovía mucho en la ciudad",
}


def speech(rng, lang):
    return " ".join(rng.sample(SPEECH[lang].split(), 12))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    lang = [rng.choice(list(SPEECH)) for _ in range(400)]
    texts = [speech(rng, code) for code in lang]
    model = fit_language_model(documents(spark, texts, lang=lang))
    asked = [rng.choice(list(SPEECH)) for _ in range(200)]
    got = {r["doc_id"]: r for r in identify_language(documents(spark, [speech(rng, code) for code in asked]), model).collect()}
    assert sum(got[i]["lang_pred"] == code for i, code in enumerate(asked)) >= 190
    assert all(0 <= r["score"] <= 1 for r in got.values())
    docs = odd_rows(spark)
    got = identify_language(docs, model)
    assert_keeps_rows(got, docs)
    assert {r["doc_id"] for r in got.filter("lang_pred = 'und'").collect()} == {0, 1, 2, 9}
    empty = documents(spark, [])
    assert fit_language_model(empty) is None and identify_language(docs, None).filter("lang_pred = 'und'").count() == docs.count()


def test_language_model_does_not_depend_on_partitions(spark):
    rng = random.Random(3)
    lang = [rng.choice(list(SPEECH)) for _ in range(300)]
    docs = documents(spark, [speech(rng, code) for code in lang], lang=lang)
    first, *others = (fit_language_model(docs.repartition(n), per_language=20) for n in (1, 7, 40))
    for model in others:
        assert (model.family.machines == first.family.machines).all()
        assert all((model.languages[name].machines == first.languages[name].machines).all() for name in first.languages)


def test_unknown_languages_and_gibberish_go(spark):
    rng = random.Random(8)
    lang = [rng.choice(list(SPEECH)) for _ in range(300)]
    texts = [" ".join(speech(rng, code) for _ in range(5)) for code in lang]
    # Random letters and a language without labels, made up for the test.
    texts += ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz   ") for _ in range(400)) for _ in range(10)]
    texts += ["hän meni kauppaan ostamaan maitoa ja leipää koska lapset olivat nälkäisiä " * 4, "ok", "123"]
    docs = documents(spark, texts, lang=lang + [None] * 13)
    kept = {r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(300), 311}
    kept = {r["doc_id"] for r in keep_known_languages(spark, documents(spark, texts), "").collect()}
    assert kept == set(range(312))


def test_repeated_passages_keep_the_first(spark):
    rng = random.Random(4)
    passage = ". ".join(prose(rng, 12) for _ in range(5)) + "."
    texts = [prose(rng, 40), f"{prose(rng, 20)}.\n{passage}\n{prose(rng, 9)}.", f"{prose(rng, 9)}. {passage.upper()} {prose(rng, 9)}.", "Yes. No.", "Yes. No.", f"{passage}\n{passage}"]
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        raw, kept, at = text.encode(), b"", 0
        for span in got[i]["removed"]:
            kept, at = kept + raw[at:span["start"]], span["stop"]
        assert (kept + raw[at:]).decode() == got[i]["text"]
    assert all(got[i]["text"] == texts[i] for i in (0, 1, 3, 4))
    assert got[2]["text"].split() == (texts[2].split(". ")[0] + ". " + texts[2].rsplit(". ", 1)[1]).split()
    assert got[5]["text"] == ""
    docs = odd_rows(spark)
    assert_keeps_rows(remove_repeated_passages(docs), docs)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_repeated_passages_of_short_lines_go_whole(spark):
    # Lists, addresses and sentences, made up for the test.
    menu = "Soup\nGreen salad\n\nFish pie\nPlum cake\nTea\n"
    mixed = "Oh.\nThe ferry leaves the old harbour at nine.\nBe early.\n"
    chinese = "今天天气很好，我们一起去公园散步。谢谢。晚上大家在河边的小店里吃饭。"
    thai = "วันนี้อากาศดีมาก เราไปเดินเล่นที่สวนสาธารณะ "
    passages = [menu, mixed, chinese, thai]
    texts = [f"Alpha\n{p}Omega\n" for p in passages] + [f"Beta\n{p}Gamma\n" for p in passages]
    texts += ["Delta\nTea\nEpsilon", "Zeta\n谢谢。Eta", "la la\n" * 3, "la la\n" * 3 + "Theta"]
    got = [r["text"] for r in remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[:4] == texts[:4]
    assert got[4:8] == ["Beta\nGamma\n"] * 4
    assert got[8:11] == texts[8:11]
    assert got[11] == "Theta"


def test_least_runs_cover_every_longer_run():
    rng = np.random.default_rng(2)
    for _ in range(50):
        sizes, text = rng.integers(1, 7, 30), np.sort(rng.integers(0, 3, 30))
        first, last = least_runs(sizes, text, 9)
        assert all(sizes[a:b + 1].sum() >= 9 and text[a] == text[b] for a, b in zip(first, last))
        for a in range(30):
            for b in range(a, 30):
                if text[a] == text[b] and sizes[a:b + 1].sum() >= 9:
                    inner = [range(f, l + 1) for f, l in zip(first, last) if a <= f and l <= b]
                    assert set().union(*inner) == set(range(a, b + 1))
