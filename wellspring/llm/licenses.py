"""Licence statements in documents.

Two things are found. Phrases are exact: the places where a licence's name
stands as consecutive words. Signatures are regular expressions in order of
priority, from machine-readable tags down to mere mentions of a name. A
signature runs only on texts that hold its keywords, and a match inside the
span of one of higher priority is dropped. Notices are often wrapped and stand
in comments, so a blank in a signature matches any white space, with the
comment marks around a line end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.words import ALPHANUMERIC, blocks, lists, texts_of

#: Phrases and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

V = r"(?:,? (?:version|v\.?|ver\.) ?| ?v?)"
LATER = r"(?:\+| or (?:any )?later| or \(at your option\) any later version)?"
#: Licences: label, keywords in lower case, tag in machine-readable notices, name
#: in prose. Every tag and name holds one of the keywords.
LICENSES = [
    ("mit", "mit|expat", r"mit(?:-0)?", r"(?:mit|expat)(?:/x11)?"),
    ("x11", "x11", r"x11", r"x11"),
    ("isc", "isc", r"isc", r"isc"),
    ("apache-2.0", "apache", r"apache-2\.0", rf"apache(?: software)?(?: licen[cs]e)?{V}2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache-1\.1", rf"apache(?: software)?(?: licen[cs]e)?{V}1\.1"),
    ("apache-1.0", "apache", r"apache-1\.0", rf"apache(?: software)?(?: licen[cs]e)?{V}1\.0"),
    ("gpl-3.0", "gpl|general", rf"gpl-3\.0{LATER}(?:-only|-or-later)?", rf"(?:gnu )?(?:general public licen[cs]e|gpl){V}3(?:\.0)?{LATER}"),
    ("gpl-2.0", "gpl|general", rf"gpl-2\.0{LATER}(?:-only|-or-later)?", rf"(?:gnu )?(?:general public licen[cs]e|gpl){V}2(?:\.0)?{LATER}"),
    ("gpl-1.0", "gpl|general", rf"gpl-1\.0{LATER}(?:-only|-or-later)?", rf"(?:gnu )?(?:general public licen[cs]e|gpl){V}1(?:\.0)?{LATER}"),
    ("lgpl-3.0", "lgpl|lesser", r"lgpl-3\.0(?:-only|-or-later)?", rf"(?:gnu )?(?:lesser general public licen[cs]e|lgpl){V}3(?:\.0)?{LATER}"),
    ("lgpl-2.1", "lgpl|lesser", r"lgpl-2\.1(?:-only|-or-later)?", rf"(?:gnu )?(?:lesser general public licen[cs]e|lgpl){V}2\.1{LATER}"),
    ("lgpl-2.0", "lgpl|library", r"lgpl-2\.0(?:-only|-or-later)?", rf"(?:gnu )?(?:library general public licen[cs]e|lgpl){V}2(?:\.0)?{LATER}"),
    ("agpl-3.0", "agpl|affero", r"agpl-3\.0(?:-only|-or-later)?", rf"(?:gnu )?(?:affero general public licen[cs]e|agpl){V}3(?:\.0)?{LATER}"),
    ("gfdl-1.3", "gfdl|documentation", r"gfdl-1\.3(?:-only|-or-later)?", rf"(?:gnu )?(?:free documentation licen[cs]e|gfdl){V}1\.3{LATER}"),
    ("gfdl-1.2", "gfdl|documentation", r"gfdl-1\.2(?:-only|-or-later)?", rf"(?:gnu )?(?:free documentation licen[cs]e|gfdl){V}1\.2{LATER}"),
    ("bsd-2-clause", "bsd", r"bsd-2-clause", r"(?:simplified|freebsd|2[- ]clause|two[- ]clause) bsd|bsd[- ]2[- ]clause"),
    ("bsd-3-clause", "bsd", r"bsd-3-clause", r"(?:new|modified|revised|3[- ]clause|three[- ]clause) bsd|bsd[- ]3[- ]clause"),
    ("bsd-4-clause", "bsd", r"bsd-4-clause", r"(?:original|4[- ]clause|four[- ]clause) bsd|bsd[- ]4[- ]clause"),
    ("bsd-0-clause", "bsd", r"0bsd", r"(?:zero[- ]clause|0[- ]clause) bsd"),
    ("mpl-2.0", "mpl|mozilla", r"mpl-2\.0", rf"(?:mozilla public licen[cs]e|mpl){V}2(?:\.0)?"),
    ("mpl-1.1", "mpl|mozilla", r"mpl-1\.1", rf"(?:mozilla public licen[cs]e|mpl){V}1\.1"),
    ("epl-2.0", "epl|eclipse", r"epl-2\.0", rf"(?:eclipse public licen[cs]e|epl){V}2(?:\.0)?"),
    ("epl-1.0", "epl|eclipse", r"epl-1\.0", rf"(?:eclipse public licen[cs]e|epl){V}1(?:\.0)?"),
    ("cddl-1.0", "cddl", r"cddl-1\.0", rf"cddl{V}1(?:\.0)?"),
    ("cddl-1.1", "cddl", r"cddl-1\.1", rf"cddl{V}1\.1"),
    ("cpl-1.0", "cpl|common", r"cpl-1\.0", rf"common public licen[cs]e{V}1(?:\.0)?"),
    ("eupl-1.2", "eupl|european", r"eupl-1\.2", rf"(?:european union public licen[cs]e|eupl){V}1\.2"),
    ("eupl-1.1", "eupl|european", r"eupl-1\.1", rf"(?:european union public licen[cs]e|eupl){V}1\.1"),
    ("osl-3.0", "osl|open", r"osl-3\.0", rf"(?:open software licen[cs]e|osl){V}3(?:\.0)?"),
    ("afl-3.0", "afl|academic", r"afl-3\.0", rf"(?:academic free licen[cs]e|afl){V}3(?:\.0)?"),
    ("artistic-2.0", "artistic", r"artistic-2\.0", rf"artistic licen[cs]e{V}2(?:\.0)?"),
    ("artistic-1.0", "artistic", r"artistic-1\.0", rf"artistic licen[cs]e{V}1(?:\.0)?"),
    ("boost-1.0", "bsl|boost", r"bsl-1\.0", rf"boost software licen[cs]e(?:{V}1(?:\.0)?)?"),
    ("business-1.1", "busl|business", r"busl-1\.1", rf"business source licen[cs]e(?:{V}1\.1)?"),
    ("zlib", "zlib", r"zlib", r"zlib(?:/libpng)?"),
    ("libpng", "libpng", r"libpng(?:-2\.0)?", r"libpng"),
    ("openssl", "openssl", r"openssl", r"openssl"),
    ("python-2.0", "python|psf", r"(?:python|psf)-2\.0", rf"(?:python software foundation|psf) licen[cs]e(?:{V}2(?:\.0)?)?"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql"),
    ("php-3.01", "php", r"php-3\.01", rf"php licen[cs]e{V}3\.01"),
    ("ruby", "ruby", r"ruby", r"ruby"),
    ("unicode", "unicode", r"unicode-(?:dfs-2016|3\.0)", r"unicode(?:,? inc\.?)?"),
    ("ncsa", "ncsa", r"ncsa", r"(?:university of illinois/)?ncsa(?: open source)?"),
    ("w3c", "w3c", r"w3c", r"w3c(?: software(?: notice and)?)?"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"unlicense", r"unlicense"),
    ("ofl-1.1", "ofl|font", r"ofl-1\.1", rf"(?:sil )?(?:open font licen[cs]e|ofl){V}1\.1"),
    ("odbl-1.0", "odbl|database", r"odbl-1\.0", rf"(?:open database licen[cs]e|odbl)(?:{V}1(?:\.0)?)?"),
    ("ms-pl", "ms-pl|microsoft", r"ms-pl", r"(?:microsoft public licen[cs]e|ms-pl)"),
    ("cc0-1.0", "cc0|creative", r"cc0-1\.0", rf"(?:creative commons zero|cc0)(?:{V}1(?:\.0)?)?"),
]
#: The Creative Commons family, one licence for each set of terms.
CC_TERMS = {
    "by": r"attribution",
    "by-sa": r"attribution[- ]share[- ]?alike",
    "by-nd": r"attribution[- ]no[- ]?deriv(?:ative)?s(?: works)?",
    "by-nc": r"attribution[- ]non[- ]?commercial",
    "by-nc-sa": r"attribution[- ]non[- ]?commercial[- ]share[- ]?alike",
    "by-nc-nd": r"attribution[- ]non[- ]?commercial[- ]no[- ]?deriv(?:ative)?s(?: works)?",
}
LICENSES += [
    (f"cc-{terms}-{version}", "cc|creative", rf"cc-{terms}-{version}".replace(".", r"\."), rf"(?:creative commons {words}|cc[- ]{terms})(?: (?:international|unported))?{V}{version}(?: (?:international|unported))?".replace("4.0", r"4(?:\.0)?").replace("3.0", r"3(?:\.0)?"))
    for terms, words in CC_TERMS.items() for version in ("3.0", "4.0")
]
#: Sentences and addresses that belong to one licence: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit", "opensource.org", r"opensource\.org/licenses/mit\b"),
    ("isc", "permission", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee"),
    ("apache-2.0", "apache.org", r"apache\.org/licenses/license-2\.0"),
    ("apache-2.0", "compliance", r"you may not use this (?:file|work) except in compliance with the license"),
    ("gpl", "redistribute", r"redistribute it and/or modify it under the terms of the gnu general public license"),
    ("gpl-3.0", "gnu.org", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl-2.0", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("lgpl-2.1", "gnu.org", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("agpl-3.0", "gnu.org", r"gnu\.org/licenses/agpl-3\.0"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,200}? nor the names of its contributors may be used to endorse or promote"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("mpl-2.0", "mozilla.org", r"mozilla\.org/mpl/2\.0"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license"),
    ("epl-2.0", "eclipse.org", r"eclipse\.org/legal/epl-(?:2\.0|v20)"),
    ("boost-1.0", "boost.org", r"boost\.org/license_1_0"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("public-domain", "domain", r"(?:is|are|placed|released|dedicated)(?: in| into| to)? the public domain"),
    ("cc0-1.0", "creativecommons.org", r"creativecommons\.org/publicdomain/zero/1\.0"),
    ("cc-by-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by/4\.0"),
    ("cc-by-sa-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/4\.0"),
    ("cc-by-sa-3.0", "creativecommons.org", r"creativecommons\.org/licenses/by-sa/3\.0"),
    ("cc-by-nc-4.0", "creativecommons.org", r"creativecommons\.org/licenses/by-nc/4\.0"),
    ("all-rights-reserved", "reserved", r"\ball rights reserved\b"),
    ("proprietary", "confidential", r"\b(?:proprietary and confidential|confidential and proprietary)\b"),
    ("proprietary", "permission", r"\b(?:may not be|do not) (?:copied|copy|reproduced?|distributed?) without (?:prior |written |express )*permission\b"),
]
#: How a licence is named, in order of priority: keywords of which one must also
#: be in the text, the pattern around the tag or name, and how sure a match is.
#: ``\x20`` is a gap without an empty line: a heading "License" has no part in the
#: name that ends the paragraph before it. A machine-readable tag may hold an
#: expression of several licences; the group is then the span of a later one.
FORMS = [
    ("spdx", r"spdx-license-identifier:[\s(]*(?:{tag}|(?:[\w.+-]+[\s)]+(?:or|and|with)[\s(]+)+({tag}))(?![\w.-])", 1.0),
    ("licen|released|distributed|available|provided|published|covered", r"\b(?:licen[cs]ed|released|distributed|available|provided|published|covered) (?:to you )?(?:by|under) (?:the |an? )?(?:terms of (?:the |an? )?)?(?:{name})(?: (?:public )?licen[cs]e)?\b", 0.9),
    ("licen", r"\b(?:{name})(?:\x20software)?\x20licen[cs]e\b", 0.7),
    ("licen", r"\blicen[cs]e[:\s]\s*(?:{name})\b", 0.6),
]
#: A licence's own heading: its full name, with the version if it has several. The
#: word "license" comes before any digit, so that "apache 2.0" alone is software.
HEADING = ("licen|creative", r"\b(?<!lesser )(?<!library )(?<!affero )(?=[a-z\s]*licen[cs]e|creative commons)(?:{name})(?!\.?\w)", 0.8)
SENTENCE_SCORE, PHRASE_SCORE = 0.95, 0.5
#: White space longer than one blank, with comment marks before and after line ends.
_MARK = r"(?:[*#/;%>|!]+|--+|<!--|-->|\.\\\"|[\"'](?=\s)|::|(?:dnl|@?rem)(?=\s))"
GAP = re.compile(rf"(?:\s+{_MARK})?\s*\n(?:\s|{_MARK})*|\s{{2,}}|[^\S ]")


@dataclass(frozen=True)
class Rule:
    """A signature; every match holds at least one keyword of each set."""

    label: str
    keywords: tuple[frozenset[str], ...]
    pattern: re.Pattern
    score: float


def _rule(label: str, keywords: list[str], pattern: str, score: float) -> Rule:
    return Rule(label, tuple(frozenset(keys.split("|")) for keys in keywords), re.compile(pattern.replace(" ", r"\s"), re.DOTALL), score)


@lru_cache(maxsize=1)
def rules() -> tuple[list[Rule], ahocorasick.Automaton]:
    """All signatures by priority, and the automaton that finds their keywords."""
    found = [_rule(label, [keys], pattern, SENTENCE_SCORE) for label, keys, pattern in SENTENCES]
    for gate, form, score in FORMS:
        found += [_rule(label, [gate, keys], form.format(tag=tag, name=name), score) for label, keys, tag, name in LICENSES]
    gate, form, score = HEADING
    found += [_rule(label, [gate, keys], form.format(name=name), score) for label, keys, _, name in LICENSES if "licen" in name or "creative commons" in name]
    found.sort(key=lambda rule: -rule.score)
    keywords = ahocorasick.Automaton()
    for key in sorted({key for rule in found for keys in rule.keywords for key in keys}):
        keywords.add_word(key, key)
    keywords.make_automaton()
    return found, keywords


@lru_cache(maxsize=4096)
def rules_for(present: frozenset[str]) -> list[Rule]:
    """The signatures that can match a text with these keywords, by priority."""
    return [rule for rule in rules()[0] if all(keys & present for keys in rule.keywords)]


def unwrap(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text with one blank for each gap, or a line end if the gap holds an
    empty line; the positions after these, and how many characters are missing
    before the first and after each."""
    gaps = [m.span() for m in GAP.finditer(text)]
    if not gaps:
        return text, np.zeros(0, int), np.zeros(1, int)
    starts, stops = np.array(gaps).T
    missing = np.concatenate([[0], np.cumsum(stops - starts - 1)])
    parts, at = [], 0
    for start, stop in gaps:
        parts += [text[at:start], "\n" if text.count("\n", start, stop) > 1 else " "]
        at = stop
    return "".join(parts) + text[at:], stops - missing[1:], missing


def signatures(text: str) -> list[tuple[str, int, int, float]]:
    """Label, start, stop and score of the signatures in a lower-case text,
    without those inside the span of one of higher priority."""
    possible = rules_for(frozenset(key for _, key in rules()[1].iter(text)))
    kept: list[tuple[str, int, int, float]] = []
    if not possible:
        return kept
    text, after, missing = unwrap(text)
    for rule in possible:
        spans = [m.span(m.lastindex or 0) for m in rule.pattern.finditer(text)]
        if spans and kept:
            starts = np.array([k[1] for k in kept])
            order = np.argsort(starts)
            starts, reach = starts[order], np.maximum.accumulate(np.array([k[2] for k in kept])[order])
            at = np.searchsorted(starts, [s for s, _ in spans], "right") - 1
            spans = [(s, e) for (s, e), i in zip(spans, at) if i < 0 or reach[i] < e]
        kept += [(rule.label, s, e, rule.score) for s, e in spans]
    starts, lasts = np.array([k[1] for k in kept], int), np.array([k[2] - 1 for k in kept], int)
    starts += missing[np.searchsorted(after, starts, "right")]
    lasts += missing[np.searchsorted(after, lasts, "right")]
    return [(label, s, e + 1, score) for (label, _, _, score), s, e in zip(kept, starts.tolist(), lasts.tolist())]


def phrase_places(hashes: np.ndarray, bounds: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of a phrase stand consecutively in one text."""
    last = len(phrase) - 1
    at = np.flatnonzero(hashes == phrase[last]) - last
    at = at[at >= 0]
    for i in range(last):
        at = at[hashes[at + i] == phrase[i]]
    return at[np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + last, "right")]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = list(PHRASES)
    phrases = [texts_of(pa.array([name])).words(ALPHANUMERIC).hashes() for name in names]
    for batch, texts in blocks(batches, "text"):
        words = texts.words(ALPHANUMERIC)
        hashes = words.hashes()
        places = [phrase_places(hashes, words.bounds, phrase) for phrase in phrases]
        label = np.repeat(np.arange(len(names)), [len(p) for p in places])
        at = np.concatenate(places)
        order = np.argsort(at, kind="stable")
        at, label = at[order], label[order]
        doc = np.searchsorted(words.bounds, at, "right") - 1
        phrase = pa.StructArray.from_arrays([pa.array([PHRASES[names[i]] for i in label], pa.string()), pa.array(at - words.bounds[doc])], ["label", "word"])
        found = [signatures(text or "") for text in pc.ascii_lower(batch.column("text")).to_pylist()]
        flat = [x for one in found for x in one]
        columns = [pa.array([x[i] for x in flat], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32(), pa.float64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(words.counts), lists(phrase, np.bincount(doc, minlength=len(texts))),
             lists(pa.StructArray.from_arrays(columns, ["label", "start", "stop", "score"]), [len(one) for one in found])],
            ["id", "n_words", "phrases", "signatures"],
        )


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and signatures of every whole text.

    Returns ``id_col``, ``n_words``, ``phrases array<struct<label, word>>``
    (word numbers from 0, in order) and ``signatures array<struct<label,
    start, stop, score>>`` (character positions, by priority), one row for
    each input row. Only A-Z are taken as lower case. A null text counts as
    empty; it has neither.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, phrases array<struct<label:string,word:bigint>>, signatures array<struct<label:string,start:int,stop:int,score:double>>"
    return rows.mapInArrow(_scan, schema).withColumnRenamed("id", id_col)
