"""Licenses that texts name or quote, found by ordered signature rules.

A text is read as words in lower case, so line breaks, comment signs and punctuation
do not matter. Every rule is a regular expression over these words. It is tried only on
texts that hold its keyword. Rules are ordered by how much a match says: a tag, a
license's name with its version or a quoted clause, an address, and last the bare name.
A match inside one of a rule that is as good or better is dropped, so "Apache License,
Version 2.0" is no second, unversioned license.

Everything is built from SQL functions, and no text leaves the task that scans it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents
from normflat.session import materialize

#: Phrases that are always reported, wherever their words stand, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label; versions (- for none); keyword; the name as words; address on the web as words (- for none).
LICENSES = """
gpl; 1.0 2.0 3.0; general public; (?:gnu )?general public licen[cs]e; gnu org licenses gpl
gpl; 1.0 2.0 3.0; gpl; (?:gnu )?gpl(?: licen[cs]e)?; gnu org licenses old licenses gpl
lgpl; 2.0 2.1 3.0; general public; (?:gnu )?(?:lesser|library) general public licen[cs]e; gnu org licenses lgpl
lgpl; 2.0 2.1 3.0; lgpl; (?:gnu )?lgpl(?: licen[cs]e)?; gnu org licenses old licenses lgpl
agpl; 1.0 3.0; affero; (?:gnu )?affero general public licen[cs]e; gnu org licenses agpl
agpl; 1.0 3.0; agpl; (?:gnu )?agpl(?: licen[cs]e)?; affero org oagpl
gfdl; 1.1 1.2 1.3; free documentation; (?:gnu )?free documentation licen[cs]e; gnu org licenses fdl
apache; 1.0 1.1 2.0; apache; apache(?: software)? licen[cs]e; apache org licenses license
mit; -; mit; (?:mit|expat) licen[cs]e; opensource org licenses mit
bsd-2-clause; -; bsd; (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?; opensource org licenses bsd 2 clause
bsd-3-clause; -; bsd; (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?; opensource org licenses bsd 3 clause
bsd-4-clause; -; bsd; (?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?; -
bsd; -; bsd; bsd(?: style)? licen[cs]e; opensource org licenses bsd license
0bsd; -; bsd; (?:zero clause bsd|bsd zero clause|0bsd)(?: licen[cs]e)?; opensource org licenses 0bsd
isc; -; isc; isc licen[cs]e; opensource org licenses isc
mpl; 1.0 1.1 2.0; mozilla; mozilla public licen[cs]e; mozilla org mpl
mpl; 1.0 1.1 2.0; mpl; mpl(?: licen[cs]e)?; mozilla org en us mpl
epl; 1.0 2.0; eclipse; eclipse public licen[cs]e; eclipse org legal epl
edl; 1.0; eclipse; eclipse distribution licen[cs]e; eclipse org org documents edl
cddl; 1.0 1.1; common development; common development and distribution licen[cs]e; opensource org licenses cddl
cpl; 1.0; common public; common public licen[cs]e; opensource org licenses cpl
ipl; 1.0; ibm; ibm public licen[cs]e; opensource org licenses ipl
eupl; 1.0 1.1 1.2; european union; european union public licen[cs]e; joinup ec europa eu software page eupl
eupl; 1.0 1.1 1.2; eupl; eupl(?: licen[cs]e)?; -
bsl; 1.0; boost; boost software licen[cs]e; boost org license
busl; 1.1; business source; business source licen[cs]e; mariadb com bsl11
sspl; 1.0; server side; server side public licen[cs]e; mongodb com licensing server side public license
elastic; 2.0; elastic; elastic licen[cs]e; elastic co licensing elastic license
artistic; 1.0 2.0; artistic; (?:perl )?artistic licen[cs]e; perlfoundation org artistic license
zlib; -; zlib; zlib(?: libpng)? licen[cs]e; zlib net zlib license
libpng; 2.0; libpng; (?:png reference library|libpng) licen[cs]e; libpng org pub png src libpng license
unlicense; -; unlicense; (?:the )?unlicense; unlicense org
wtfpl; 2.0; wtfpl; wtfpl(?: licen[cs]e)?; wtfpl net
psf; 2.0; python; python software foundation licen[cs]e; python org psf license
python; 2.0; python; python licen[cs]e; docs python org license
php; 3.0 3.01; php; php licen[cs]e; php net license
ruby; -; ruby; ruby licen[cs]e; ruby lang org en license
openssl; -; openssl; openssl licen[cs]e; openssl org source license
curl; -; curl; curl licen[cs]e; curl se docs copyright
postgresql; -; postgresql; postgresql licen[cs]e; postgresql org about licence
ntp; -; ntp; ntp licen[cs]e; opensource org licenses ntp
ncsa; -; illinois; university of illinois ncsa open source licen[cs]e; opensource org licenses ncsa
x11; -; x11; x11 licen[cs]e; -
w3c; -; w3c; w3c software(?: notice and)? licen[cs]e; w3 org consortium legal copyright software
ofl; 1.0 1.1; open font; (?:sil )?open font licen[cs]e; scripts sil org ofl
lppl; 1.0 1.2 1.3; latex; latex project public licen[cs]e; latex project org lppl
afl; 2.1 3.0; academic free; academic free licen[cs]e; opensource org licenses afl
ecl; 1.0 2.0; educational community; educational community licen[cs]e; opensource org licenses ecl
osl; 2.0 3.0; open software; open software licen[cs]e; opensource org licenses osl
ms-pl; -; microsoft; microsoft public licen[cs]e; opensource org licenses ms pl
ms-rl; -; microsoft; microsoft reciprocal licen[cs]e; opensource org licenses ms rl
qpl; 1.0; public license; q public licen[cs]e; opensource org licenses qpl
sleepycat; -; sleepycat; sleepycat(?: public)? licen[cs]e; opensource org licenses sleepycat
vim; -; vim; vim licen[cs]e; -
beerware; -; beerware; beerware licen[cs]e; -
odbl; 1.0; open database; open database licen[cs]e; opendatacommons org licenses odbl
odc-by; 1.0; open data commons; open data commons attribution licen[cs]e; opendatacommons org licenses by
pddl; 1.0; public domain dedication; (?:open data commons )?public domain dedication and licen[cs]e; opendatacommons org licenses pddl
cdla-permissive; 1.0 2.0; community data; community data licen[cs]e agreement permissive; cdla dev permissive
cdla-sharing; 1.0; community data; community data licen[cs]e agreement sharing; cdla dev sharing
ogl-uk; 1.0 2.0 3.0; open government; open government licen[cs]e; nationalarchives gov uk doc open government licence version
etalab; 2.0; etalab; (?:etalab )?(?:open licen[cs]e|licence ouverte)(?: etalab)?; etalab gouv fr licence ouverte
cecill; 1.0 2.0 2.1; cecill; cecill(?: free software)?(?: licen[cs]e)?; cecill info licences
mulan-psl; 1.0 2.0; mulan; mulan(?: permissive software licen[cs]e| psl); license coscl org cn mulanpsl2
openrail; -; openrail; (?:creativeml |bigscience )?openrail(?: [ms])?(?: licen[cs]e)?; -
rail; 1.0; responsible ai; (?:bigscience )?responsible ai licen[cs]e; -
cc0; 1.0; cc0; (?:creative commons )?cc0; -
cc0; 1.0; creative commons; creative commons (?:zero|public domain dedication); -
cc-pdm; 1.0; public domain mark; (?:creative commons )?public domain mark; creativecommons org publicdomain mark
"""

#: Label; keyword; words that only this license, or a notice of this kind, has.
CLAUSES = """
mit; hereby granted; permission is hereby granted free of charge to any person obtaining a copy
x11; x consortium; except as contained in this notice the name of the x consortium
isc; without fee; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause; endorse; neither the names? of .{1,120}? nor the names of (?:its|their) contributors may be used to endorse
bsd-4-clause; advertising; all advertising materials mentioning features or use of this software must display
apache-2.0; applicable law; unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl; free software; is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl; free software; is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl; free software; is free software you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0; source code form; this source code form is subject to the terms of the mozilla public license v 2 0
zlib; misrepresented; the origin of this software must not be misrepresented
bsl-1.0; boost; distributed under the boost software license version 1 0
unlicense; public domain; this is free and unencumbered software released into the public domain
wtfpl; what the; do what the fuck you want to public license
beerware; beer; if we meet some day and you think this stuff is worth it you can buy me a beer
public-domain; public domain; (?:released|placed|dedicated) (?:in|in to|into|to) the public domain
public-domain; public domain; (?:is|are) in the public domain
all-rights-reserved; rights reserved; all rights reserved
proprietary; proprietary; (?:proprietary and confidential|confidential and proprietary)
proprietary; unauthorized; unauthori[sz]ed copying of this file via any medium is strictly prohibited
no-derivatives; written permission; may not be reproduced .{0,80}? without .{0,40}? written permission
"""

#: Parts of Creative Commons licenses, as they stand in a label and in full.
_COMMONS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: How much a match says, by the order of its rule: tag, versioned name or clause, address, bare name, phrase.
TAG, FULL, ADDRESS, NAME, PHRASE = range(5)
CERTAINTY = (1.0, 0.95, 0.9, 0.7, 0.5)

_BETWEEN = r"(?: licen[cs]e)?(?: as published by the free software foundation)?(?: either)?(?: international| unported)?(?: version| ver| v)?(?: v?|v)"
_NO_WORD = r"[\x00-/:-@\[-`{-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> str:
    return text.replace("-", " ").replace(".", " ")


def _version(number: str) -> str:
    """A version's words: the last zero may be missing, and no further digit follows."""
    return (f"{number[:-2]}(?: 0)?" if number.endswith(".0") else _words(number)) + "(?! [0-9] )"


def _forms(label: str, versions: list[str], keyword: str, name: str, address: str) -> list[tuple[str, int, str, str]]:
    """All rules of one license: ``(label, order, keyword, pattern)``."""
    tag = "spdx license identifier "
    rules = [(label, TAG, "spdx", tag + _words(label)), (label, NAME, keyword, name)]
    rules += [(label, ADDRESS, address.split()[0], address)] * (address != "-")
    for v in versions:
        own = f"{label}-{v}"
        rules += [(own, TAG, "spdx", tag + _words(own) + "(?: only| or later)?"), (own, FULL, keyword, name + _BETWEEN + _version(v))]
        rules += [(own, ADDRESS, address.split()[0], f"{address}(?: v| version)? ?{_version(v)}")] * (address != "-")
    return rules


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules in their order: ``(label, order, keyword, pattern)``."""
    rules = [(label, PHRASE, words.split()[0], words) for words, label in PHRASES.items()]
    for line in LICENSES.strip().splitlines():
        label, versions, keyword, name, address = line.split("; ")
        rules += _forms(label, [v for v in versions.split() if v != "-"], keyword, name, address)
    for line in CLAUSES.strip().splitlines():
        label, keyword, words = line.split("; ")
        rules.append((label, FULL, keyword, words))
    for kind in COMMONS:
        full = " ".join(_COMMONS[part] for part in kind.split("-"))
        rules += _forms(f"cc-{kind}", list(COMMONS_VERSIONS), "cc by", f"cc {_words(kind)}", f"creativecommons org licenses {_words(kind)}")
        rules += _forms(f"cc-{kind}", list(COMMONS_VERSIONS), "creative commons", f"creative commons {full}", "-")
    return sorted(dict.fromkeys(rules), key=lambda r: r[1])


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def scan(docs: DataFrame, rules: list[tuple[str, int, str, str]]) -> DataFrame:
    """Each row with its number ``row``, ``n_words`` and, as ``found``, the matches of each rule.

    ``found`` tells how many words lie before, between and in the matches.
    """
    listed = [{"label": label, "order": order, "keyword": keyword, "pattern": f"(?<= )(?:{pattern})(?= )"} for label, order, keyword, pattern in rules]
    table = F.from_json(F.lit(json.dumps(listed)), "array<struct<label:string,order:int,keyword:string,pattern:string>>")
    keywords = F.array(*[F.lit(k) for k in sorted({r["keyword"] for r in listed})])
    text = F.translate(F.coalesce("text", F.lit("")), _CAPITALS, _CAPITALS.lower())
    rows = docs.select("doc_id", F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _NO_WORD, " ")), F.lit(" ")).alias("words"))
    rows = rows.select("doc_id", "words", F.filter(keywords, lambda k: F.contains("words", k)).alias("held"))

    def match(rule: Column) -> Column:
        return F.struct(rule["label"].alias("label"), rule["order"].alias("order"),
                        F.transform(F.split("words", rule["pattern"], -1), _spaces).alias("between"),
                        F.transform(F.regexp_extract_all("words", rule["pattern"], F.lit(0)), _spaces).alias("inside"))

    tried = F.filter(table, lambda r: F.array_contains("held", r["keyword"]))
    found = F.filter(F.transform(tried, match), lambda m: F.size(m["inside"]) > 0)
    n_words = F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1)
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", n_words.cast("long").alias("n_words"),
                       F.when(F.size("held") > 0, found).alias("found"))


def places(scanned: DataFrame) -> DataFrame:
    """One row per match: ``row``, ``label``, ``order`` and its words from ``start`` to before ``end``."""
    rules = scanned.select("row", F.posexplode("found").alias("rule", "m")).select("row", "rule", "m.*")
    each = rules.select("row", "rule", "label", "order", F.posexplode(F.arrays_zip("inside", F.slice("between", F.lit(1), F.size("inside")).alias("before"))).alias("at", "m"))
    so_far = Window.partitionBy("row", "rule").orderBy("at")
    start = F.sum(F.col("m.before") + F.col("m.inside")).over(so_far) - F.col("m.inside") - 1
    return each.select("row", "label", "order", start.alias("start"), (start + F.col("m.inside") + 1).alias("end"))


def drop_contained(matches: DataFrame) -> DataFrame:
    """Leave out matches that lie inside another one whose rule comes as early or earlier.

    Of matches at the same place, the one of the earliest rule stays, and of equal ones
    that with the first label.
    """
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "order", "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("order") <= k, F.col("end"))).over(before) for k in range(NAME + 1)]
    inside = F.get(F.array(*reach), F.col("order")) >= F.col("end")
    return matches.withColumn("_inside", F.coalesce(inside, F.lit(False))).where(~F.col("_inside")).drop("_inside")


def find_licenses(docs: DataFrame) -> DataFrame:
    """What each row's text says about licenses.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for :data:`PHRASES`; ``labels`` of these and all rules, and the
    ``score`` of the surest match. Labels are sorted lists. A null text counts as
    empty, and a text without a license has empty lists and score 0. Repeated rows
    are scanned each. Further columns are ignored.
    """
    scanned = materialize(scan(docs, signature_rules()), "scanned")
    matches = materialize(places(scanned), "matches")
    base = F.col("order") == PHRASE
    phrases = matches.where(base).groupBy("row").agg(
        F.count(F.lit(1)).alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"), F.collect_set("label").alias("base_labels"))
    named = drop_contained(matches.where(~base)).groupBy("row").agg(F.collect_set("label").alias("named"), F.min("order").alias("best"))
    rows = scanned.drop("found").join(phrases, "row", "left").join(named, "row", "left")
    none = F.array().cast("array<string>")
    base_labels, named_labels = F.coalesce("base_labels", none), F.coalesce("named", none)
    surest = F.coalesce("best", F.when(F.col("n_base") > 0, PHRASE))
    score = F.coalesce(F.get(F.array(*map(F.lit, CERTAINTY)), surest), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.array_sort(base_labels).alias("base_labels"), F.array_sort(F.array_union(base_labels, named_labels)).alias("labels"), score.alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each row of ``documents``, with labels joined by commas."""
    found = find_licenses(read_documents(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
