"""Scan texts for licenses with ordered signature rules, in Spark SQL functions only.

Each license has a keyword and a pattern of its name; from those come three rules: the name
after a grant ("licensed under ..."), its SPDX tag, and the bare name. Short names such as
"MIT" count after a grant only. Sentences of license texts are rules too. A text is only
searched by the rules whose keyword it holds. Where matches overlap, one that lies inside
another is dropped; of equal ones, the rule with the better priority stays.

Beside the rules, four plain phrases are looked up word by word. Null and empty texts hold
no words and no license. Letters A-Z count as lower case.
"""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

NOT_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword, pattern of the name. A blank stands for any white space.
LICENSES = r"""
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e,?(?: v(?:ersion)? ?3(?:\.0)?)?
gpl-1.0 | general public | (?:gnu )?general public licen[cs]e,? (?:v(?:ersion)?\.? ?)?1(?:\.0)?\b(?!\.\d)
gpl-2.0 | general public | (?:gnu )?general public licen[cs]e,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
gpl-3.0 | general public | (?:gnu )?general public licen[cs]e,? (?:v(?:ersion)?\.? ?)?3(?:\.0)?\b(?!\.\d)
gpl | general public | gnu general public licen[cs]e
gpl-2.0 | gpl | \bgpl[- ]?(?:v(?:ersion)?\.? ?)?2(?:\.0)?\b
gpl-3.0 | gpl | \bgpl[- ]?(?:v(?:ersion)?\.? ?)?3(?:\.0)?\b
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e,? (?:v(?:ersion)?\.? ?)?2\.1\b
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e,? (?:v(?:ersion)?\.? ?)?3(?:\.0)?\b(?!\.\d)
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl-2.0 | library general | (?:gnu )?library general public licen[cs]e
gfdl | free documentation | (?:gnu )?free documentation licen[cs]e(?:,? v(?:ersion)? ?1\.[1-3])?
apache-1.0 | apache | apache licen[cs]e,? (?:v(?:ersion)?\.? ?)?1\.0\b
apache-1.1 | apache | apache (?:software )?licen[cs]e,? (?:v(?:ersion)?\.? ?)?1\.1\b
apache-2.0 | apache | apache (?:software )?licen[cs]e,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
apache | apache | apache licen[cs]e
mit | mit | \bmit licen[cs]e\b
mit | permission is hereby | permission is hereby granted, free of charge, to any person obtaining a copy
isc | isc | \bisc licen[cs]e\b
isc | permission to use | permission to use, copy, modify,? and(?:/or)? distribute this software
bsd-2-clause | bsd | (?:2-clause|simplified) bsd licen[cs]e|bsd[- ]2[- ]clause(?: licen[cs]e)?
bsd-3-clause | bsd | (?:3-clause|new|modified|revised) bsd licen[cs]e|bsd[- ]3[- ]clause(?: licen[cs]e)?
bsd-4-clause | bsd | (?:4-clause|original) bsd licen[cs]e|bsd[- ]4[- ]clause(?: licen[cs]e)?
bsd-0-clause | bsd | (?:zero-clause) bsd licen[cs]e|0bsd
bsd | bsd | \bbsd licen[cs]e\b
bsd | redistribution and use | redistribution and use in source and binary forms
mpl-1.1 | mozilla | mozilla public licen[cs]e,? (?:v(?:ersion)?\.? ?)?1\.1\b
mpl-2.0 | mozilla | mozilla public licen[cs]e,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
mpl | mozilla | mozilla public licen[cs]e
epl-1.0 | eclipse | eclipse public licen[cs]e,?(?: -)? (?:v(?:ersion)?\.? ?)?1(?:\.0)?\b(?!\.\d)
epl-2.0 | eclipse | eclipse public licen[cs]e,?(?: -)? (?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
epl | eclipse | eclipse public licen[cs]e
eupl | european union | european union public licen[cs]e
cddl | common development | common development and distribution licen[cs]e
cpl | common public | common public licen[cs]e
artistic-1.0 | artistic | artistic licen[cs]e,? (?:v(?:ersion)? ?)?1(?:\.0)?
artistic-2.0 | artistic | artistic licen[cs]e,? (?:v(?:ersion)? ?)?2(?:\.0)?
artistic | artistic | \bartistic licen[cs]e\b
bsl-1.0 | boost | boost software licen[cs]e
zlib | zlib | \bzlib(?:/libpng)? licen[cs]e
unlicense | unlicense | \bthe unlicense\b
wtfpl | do what the | do what the f\w+ you want to public licen[cs]e
psf | python | python software foundation licen[cs]e
php | php | \bphp licen[cs]e\b
ruby | ruby | \bruby licen[cs]e\b
openssl | openssl | openssl licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | open font | (?:sil )?open font licen[cs]e
odbl | open database | open (?:data commons )?(?:open )?database licen[cs]e
odc-by | data commons | open data commons attribution licen[cs]e
pddl | public domain | public domain dedication and licen[cs]e
public-domain | public domain | (?:in|into|to) the public domain
cc0-1.0 | cc0 | \bcc0(?:[- ]1\.0)?\b
busl-1.1 | business source | business source licen[cs]e
sspl-1.0 | server side | server side public licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
intel | intel | intel open source licen[cs]e
ibm-pl | ibm | ibm public licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
osl-3.0 | open software | open software licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e
ecl-2.0 | educational community | educational community licen[cs]e
upl-1.0 | universal permissive | universal permissive licen[cs]e
ncsa | ncsa | (?:university of illinois/)?ncsa (?:open source )?licen[cs]e
cecill | cecill | \bcecill(?:-[bc])?\b
vim | vim | \bvim licen[cs]e\b
proprietary | all rights | all rights reserved
proprietary | confidential | proprietary and confidential
blueoak-1.0.0 | blue oak | blue oak model licen[cs]e
mulanpsl-2.0 | mulan | mulan permissive software licen[cs]e
w3c | w3c | w3c software (?:notice and |and document )?licen[cs]e
x11 | x11 | \bx11 licen[cs]e\b
curl | curl | \bcurl licen[cs]e\b
libpng | libpng | \blibpng licen[cs]e\b
icu | icu | \bicu licen[cs]e\b
json | json | \bjson licen[cs]e\b
ftl | freetype | freetype (?:project )?licen[cs]e
imagemagick | imagemagick | imagemagick licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
qpl-1.0 | q public | \bq public licen[cs]e
spl-1.0 | sun public | sun public licen[cs]e
cpal-1.0 | common public attribution | common public attribution licen[cs]e
rpl-1.5 | reciprocal public | \breciprocal public licen[cs]e
npl | netscape | netscape public licen[cs]e
lpl-1.02 | lucent | lucent public licen[cs]e
rpsl-1.0 | realnetworks | realnetworks public source licen[cs]e
lppl | latex project | latex project public licen[cs]e
nasa-1.3 | nasa open | nasa open source agreement
ngpl | nethack | nethack general public licen[cs]e
zpl | zope | zope public licen[cs]e
wxwindows | wxwindows | wxwindows library licen[cs]e
watcom-1.0 | watcom | (?:sybase )?open watcom public licen[cs]e
nposl-3.0 | non-profit open | non-profit open software licen[cs]e
simpl-2.0 | simple public | simple public licen[cs]e
apl-1.0 | adaptive public | adaptive public licen[cs]e
aal | attribution assurance | attribution assurance licen[cs]e
hpnd | historical permission | historical permission notice and disclaimer
vsl-1.0 | vovida | vovida software licen[cs]e
rscpl | ricoh | ricoh source code public licen[cs]e
ogtsl | test suite | open group test suite licen[cs]e
beerware | beer | \bbeer-?ware licen[cs]e
commons-clause | commons clause | \bcommons clause\b
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter|free trial|internal use) licen[cs]e
hippocratic | hippocratic | hippocratic licen[cs]e
openrail | rail | \b(?:creativeml )?open ?rail(?:-?\+?\+?-?m)? licen[cs]e
llama | llama | \bllama [0-9.]+ community licen[cs]e
cdla | community data | community data licen[cs]e agreement
ogl-uk | open government | open government licen[cs]e
ogl-1.0a | open gam | open gam(?:e|ing) licen[cs]e
opl-1.0 | open publication | open publication licen[cs]e
free-art | free art | free art licen[cs]e
cern-ohl | cern | cern open hardware licen[cs]e
tapr-ohl | tapr | tapr open hardware licen[cs]e
solderpad | solderpad | solderpad hardware licen[cs]e
gpl-2.0 | gnu gpl | \bgnu gpl,? (?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
gpl-3.0 | gnu gpl | \bgnu gpl,? (?:v(?:ersion)?\.? ?)?3(?:\.0)?\b(?!\.\d)
gpl | gnu gpl | \bgnu gpl\b
lgpl-2.0 | lgpl | \blgpl[- ]?(?:v(?:ersion)?\.? ?)?2(?:\.0)?\b(?!\.\d)
lgpl-2.1 | lgpl | \blgpl[- ]?(?:v(?:ersion)?\.? ?)?2\.1\b
lgpl-3.0 | lgpl | \blgpl[- ]?(?:v(?:ersion)?\.? ?)?3(?:\.0)?\b
agpl-3.0 | agpl | \bagpl[- ]?(?:v(?:ersion)?\.? ?)?3(?:\.0)?\b
mpl-1.1 | mpl | \bmpl[- ]?(?:v(?:ersion)?\.? ?)?1\.1\b
mpl-2.0 | mpl | \bmpl[- ]?(?:v(?:ersion)?\.? ?)?2\.0\b
epl-1.0 | epl | \bepl[- ]?(?:v(?:ersion)?\.? ?)?1\.0\b
epl-2.0 | epl | \bepl[- ]?(?:v(?:ersion)?\.? ?)?2\.0\b
eupl-1.2 | eupl | \beupl[- ]?v?1\.2\b
cddl-1.0 | cddl | \bcddl[- ]?v?1\.0\b
apache-2.0 | license-2.0 | apache\.org/licenses/license-2\.0
"""

# Short names that mean a license only after "licensed under" and the like.
SHORT_NAMES = r"""
apache-1.1 | apache | apache[- ]v?1\.1\b
apache-2.0 | apache | apache[- ]?(?:v(?:ersion)? ?)?2(?:\.0)?\b
apache | apache | apache\b(?![- ]?v?(?:ersion)? ?\d)
mit | mit | mit\b
x11 | x11 | x11\b
isc | isc | isc\b
bsd-2-clause | bsd | bsd-?2\b|2-clause bsd\b
bsd-3-clause | bsd | bsd-?3\b|(?:3-clause|new|modified|revised) bsd\b
bsd | bsd | bsd\b(?!-?\d)
gpl | gpl | gpl\b(?![- ]?v?\d)
lgpl | lgpl | (?:gnu )?lgpl\b(?![- ]?v?\d)
agpl-3.0 | agpl | (?:gnu )?agpl\b
gfdl | gfdl | (?:gnu )?gfdl\b
mpl | mpl | mpl\b(?![- ]?v?\d)
epl | epl | epl\b(?![- ]?v?\d)
eupl | eupl | eupl\b(?![- ]?v?\d)
cddl | cddl | cddl\b(?![- ]?v?\d)
cpl | cpl | cpl\b
artistic-2.0 | artistic | artistic[- ]2(?:\.0)?\b
bsl-1.0 | boost | boost\b
zlib | zlib | zlib\b
wtfpl | wtfpl | wtfpl\b
unlicense | unlicense | unlicense\b
ofl-1.1 | ofl | (?:sil )?ofl\b
odbl | odbl | odbl\b
sspl-1.0 | sspl | sspl\b
busl-1.1 | busl | busl\b
upl-1.0 | upl | upl\b
ms-pl | ms-pl | ms-pl\b
"""

# Sentences that stand in one license's text or notice only.
SENTENCES = r"""
mit | this permission notice | the above copyright notice and this permission notice (?:\(including the next paragraph\) )?shall be included in all copies or substantial portions of the software
x11 | except as contained | except as contained in this notice, the names? of [^.]{1,100} shall not be used in advertising or otherwise to promote the sale
ncsa | deal with the software | to deal with the software without restriction
bsl-1.0 | person or organization | to any person or organization obtaining a copy of the software and accompanying documentation
upl-1.0 | condition set forth | subject to the condition set forth below, permission is hereby granted to any person obtaining a copy
json | good, not evil | the software shall be used for good, not evil
bsd-3-clause | endorse or promote | neither the names? of [^.]{1,100} nor the names of (?:its|their) contributors may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
apache-2.0 | required by applicable | unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an
gpl-1.0 | mercy of those | try to keep users at the mercy of those companies
gpl-2.0 | general public | gnu general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 2\b
gpl-3.0 | general public | gnu general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 3\b
gpl-3.0 | copyleft | the gnu general public license is a free, copyleft license for software
lgpl-2.0 | library general | gnu library general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 2\b
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 2\.1
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 3\b
lgpl-2.1 | lesser gpl | this is the first released version of the lesser gpl
lgpl-2.0 | library gpl | this is the first released version of the library gpl
agpl-3.0 | affero | gnu affero general public licen[cs]e,? as published by the free software foundation[;,:] (?:either )?version 3\b
agpl-3.0 | copyleft | the gnu affero general public license is a free, copyleft license for software
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license, v\. 2\.0
mpl-1.1 | contents of this file | the contents of this file are subject to the mozilla public license version 1\.1
zlib | altered source | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | just do what | you just do what the f\w+ you want to
cc0-1.0 | with this deed | the person who associated a work with this deed has dedicated the work to the public domain
artistic-1.0 | intent of this document | the intent of this document is to state the conditions under which a package may be copied
artistic-2.0 | free software package | this license establishes the terms under which a given free software package may be copied
psf | making python | psf is making python available to licensee
openssl | openssl | this product includes software developed by the openssl project
php | includes php | this product includes php software, freely available from
postgresql | written agreement | without fee, and without a written agreement is hereby granted
beerware | buy me a beer | you can buy me a beer in return
sspl-1.0 | as a service | if you make the functionality of the program or a modified version available to third parties as a service
busl-1.1 | non-production | redistribute, and make non-production use of the licensed work
elastic-2.0 | managed service | you may not provide the software to third parties as a hosted or managed service
"""

GRANT = r"(?:licen[cs]ed|released|distributed|available|published|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?"
GRANT_UNDER = GRANT.replace("(?:under|by)", "under")  # "licensed by MIT" names an owner
CREATIVE_COMMONS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]


def _spaced(pattern: str) -> str:
    """The pattern with any white space for its blanks."""
    return pattern.replace(" ", r"\s+").replace(r"\s+?", r"\s*")


def _gate(rules: list[tuple[str, str, int, float, str]]) -> str:
    """A short pattern that every text with a match holds: most rules ask for a form of "license"."""
    pieces = {"licen", r"\bcc[^a-z]+by", r"(?:released|distributed|available|published|covered)\s+under\s"}
    for _, keyword, priority, _, pattern in rules:
        if priority and keyword != "cc":
            needed = pattern.removeprefix("(?i)(?:").removesuffix(")")
            while (less := re.sub(r"\((?:\?[:!])?[^()]*\)\??", "", needed)) != needed:
                needed = less
            if not all("licen" in way for way in needed.split("|")):
                edge = r"\b" if needed.startswith(rf"\b{keyword}") else ""
                pieces.add(edge + keyword.replace(" ", r"\s+"))
    return "(?i)" + "|".join(sorted(pieces))


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """(label, keyword, priority, confidence, pattern) of every rule; lower priorities come first."""
    named, short, sentences = ([tuple(part.strip() for part in line.split(" | ", 2)) for line in table.strip().split("\n")]
                               for table in (LICENSES, SHORT_NAMES, SENTENCES))
    for kind in CREATIVE_COMMONS:
        words = kind.replace("-", "[- ]")
        named += [(f"cc-{kind}-{v}", "cc", rf"\bcc[- ]{words}[- ]{v.replace('.', '[.]')}") for v in ("2.0", "2.5", "3.0", "4.0")]
        named.append((f"cc-{kind}", "cc", rf"\bcc[- ]{words}\b"))
    long_names = {"by": "attribution", "by-sa": "attribution[- ]share ?alike", "by-nc": "attribution[- ]non-?commercial"}
    named += [(f"cc-{k}", "creative commons", f"creative commons {v}") for k, v in long_names.items()]
    rules = [(label, keyword, 1, 1.0, f"(?i)(?:{_spaced(sentence)})") for label, keyword, sentence in sentences]
    rules += [(label, keyword, 0, 1.0, f"(?i)(?:{_spaced(GRANT_UNDER)})(?:{_spaced(name)})") for label, keyword, name in short]
    for label, keyword, name in named:
        rules.append((label, keyword, 2, 0.8, f"(?i)(?:{_spaced(name)})"))
        rules.append((label, keyword, 0, 1.0, f"(?i)(?:{_spaced(GRANT)})(?:{_spaced(name)})"))
    tags = dict.fromkeys(label for label, _, _ in named if label != "proprietary")
    rules += [(t, "spdx", 1, 1.0, rf"(?i)spdx-license-identifier:\s*{t.replace('.', '[.]')}(?:-only|-or-later)?(?![\w.-])")
              for t in tags]
    return rules


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand consecutively."""
    parts = phrase.split()
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: reduce(
        Column.__and__, [F.coalesce(F.get(words, i + k) == part, F.lit(False)) for k, part in enumerate(parts)]))


def _surviving_matches(texts: DataFrame) -> DataFrame:
    """(row_key, label, confidence) of the matches that no other match covers. ``texts``: row_key, text."""
    spark = texts.sparkSession
    rules = spark.createDataFrame(signature_rules(), "label string, keyword string, priority int, confidence double, pattern string")
    keywords = sorted({rule[1] for rule in signature_rules()})
    lowered = F.regexp_replace(_lowered(F.col("text")), r"\s+", " ")  # names may be wrapped
    held = texts.withColumn("lowered", lowered).withColumn("keyword", F.explode(F.filter(
        F.array(*map(F.lit, keywords)), lambda k: F.contains(F.col("lowered"), k)))).drop("lowered")
    tried = held.join(F.broadcast(rules), "keyword").withColumn("hits", F.expr("regexp_extract_all(text, pattern, 0)")).where(
        "size(hits) > 0")
    # The pieces between matches give their places.
    pieces = tried.select("row_key", "label", "priority", "confidence", "pattern", F.posexplode(
        F.arrays_zip(F.expr("split(text, pattern)").alias("gap"), F.col("hits").alias("hit"))).alias("n", "piece"))
    along = Window.partitionBy("row_key", "label", "pattern").orderBy("n")
    end = F.sum(F.length("piece.gap") + F.coalesce(F.length("piece.hit"), F.lit(0))).over(along)
    spans = pieces.withColumn("end", end).where("piece.hit is not null").withColumn(
        "start", F.col("end") - F.length("piece.hit"))
    earlier = (Window.partitionBy("row_key").orderBy("start", F.desc("end"), "priority", "label", "pattern")
               .rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("reach", F.max("end").over(earlier)).where("reach is null or reach < end").select(
        "row_key", "label", "confidence")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) of each document.

    ``labels`` holds those of phrases and rules, ``score`` the confidence of the best rule."""
    column = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), column.alias("text"), F.xxhash64(F.col(key), column).alias("row_key"))
    found = _surviving_matches(rows.where(F.col("text").rlike(_gate(signature_rules()))).dropDuplicates(["row_key"]).select("row_key", "text"))
    by_row = found.groupBy("row_key").agg(F.collect_set("label").alias("found"), F.max("confidence").alias("best"))

    phrase_gate = "(?i)" + "|".join(f"[{NOT_WORD}]+".join(p.split()) for p in PHRASES)
    words = F.when(F.col("text").rlike(phrase_gate), F.regexp_extract_all(
        _lowered(F.col("text")), F.lit(f"[^{NOT_WORD}]+"), F.lit(0)))
    counted = rows.select("id", "row_key", F.regexp_count("text", F.lit(f"[^{NOT_WORD}]+")).cast("long").alias("n_words"),
                          words.alias("words"))
    places = {label: _phrase_starts(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    based = counted.select("id", "row_key", "n_words", *(places[p].alias(f"at_{k}") for k, p in enumerate(places)))
    every = F.flatten(F.array(*(F.coalesce(F.col(f"at_{k}"), F.array().cast("array<int>")) for k in range(len(places)))))
    labels = F.array_compact(F.array(*(F.when(F.size(f"at_{k}") > 0, F.lit(p)) for k, p in enumerate(places))))
    based = based.select("id", "row_key", "n_words", every.alias("every"), F.array_sort(labels).alias("base"))
    return based.join(by_row, "row_key", "left").select(
        F.col("id").alias(key), "n_words", F.size("every").cast("long").alias("n_base"),
        F.array_min("every").cast("long").alias("first_word"), F.array_max("every").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.coalesce("best", F.when(F.size("base") > 0, F.lit(0.5)), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses found in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
