"""License scans: ordered signature rules over the words of a text.

A rule has a label, a priority, a keyword and a regular expression. Expressions
read lower-case words separated by single blanks, so line breaks, punctuation and
comment signs in a notice do not matter; "2.0" reads "2 0". A rule is tried only
where its first word stands and its keyword follows soon after. If one detection
lies inside another of the same or a higher priority, only the outer one counts.
License fields ("SPDX-License-Identifier: MIT OR Apache-2.0") may name several
licenses, so what a field's rules find hides nothing inside it.

Everything is a projection of expressions: a scan moves no row.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.running import let, running
from farebox.llm.tables import read_table

#: What stands between words. Words are digits, ASCII letters and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words that a rule's expression may read, its first one included. License fields are read to their end.
REACH = 40

#: Phrases that are always reported, wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: One rule a line: label; priority (3: a grant or notice, 2: a name with version, 1: a bare name); keyword; expression.
RULES = """
apache-2.0; 3; apache; licensed under the apache (?:software )?license(?: version)? 2(?: 0)?
apache-2.0; 3; apache; released under the apache (?:software )?license(?: version)? 2(?: 0)?
apache-2.0; 3; apache; distributed under the apache (?:software )?license(?: version)? 2(?: 0)?
apache-2.0; 3; apache; under the terms of the apache license(?: version)? 2(?: 0)?
apache-2.0; 3; apache; subject to the apache license(?: version)? 2(?: 0)?
apache-1.1; 3; apache; licensed under the apache (?:software )?license(?: version)? 1 1
apache; 3; apache; licensed under the apache (?:software )?license
apache-2.0; 2; version; apache (?:software )?license(?: version)? 2(?: 0)?
apache-2.0; 2; 2; apache 2(?: 0)? licen[cs]ed?
apache-2.0; 2; 2 0; apache 2 0(?! [0-9])
apache-1.1; 2; 1 1; apache (?:software )?license(?: version)? 1 1
apache-1.0; 2; 1 0; apache (?:software )?license(?: version)? 1 0
apache; 1; license; apache (?:software )?license
apache-2.0; 2; org; www apache org licenses license 2 0
mit; 3; mit; licensed under the (?:terms of the )?mit license
mit; 3; mit; released under the (?:terms of the )?mit license
mit; 3; mit; distributed under the (?:terms of the )?mit license
mit; 3; mit; available under the (?:terms of the )?mit license
mit; 3; mit; published under the (?:terms of the )?mit license
mit; 3; free of charge; permission is hereby granted free of charge to any person obtaining a copy
mit; 3; as is; the software is provided as is without warranty of any kind express or implied
mit-0; 2; attribution; mit no attribution
mit; 1; license; mit licen[cs]ed?
mit; 1; license; expat license
x11; 1; license; x11 license
isc; 3; isc; licensed under the isc license
isc; 3; fee; permission to use copy modify and or distribute this software for any purpose with or without fee
isc; 1; license; isc license
bsd-3-clause; 3; bsd; licensed under the (?:3 clause|three clause|new|revised|modified) bsd license
bsd-2-clause; 3; bsd; licensed under the (?:2 clause|two clause|simplified|freebsd) bsd license
bsd-3-clause; 3; bsd; licensed under the bsd 3 clause license
bsd-2-clause; 3; bsd; licensed under the bsd 2 clause license
bsd; 3; bsd; licensed under (?:the|a) bsd(?: style)? license
bsd; 3; bsd; released under (?:the|a) bsd(?: style)? license
bsd; 3; binary forms; redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause; 3; endorse; neither the name of .{1,120}? may be used to endorse or promote products
bsd-4-clause; 3; advertising; all advertising materials mentioning features or use of this software
bsd-3-clause; 2; clause; bsd 3 clause(?: license)?
bsd-2-clause; 2; clause; bsd 2 clause(?: license)?
bsd-4-clause; 2; clause; bsd 4 clause(?: license)?
0bsd; 2; bsd; zero clause bsd
bsd-3-clause; 2; bsd; revised bsd license
bsd-3-clause; 2; bsd; new bsd license
bsd-2-clause; 2; bsd; simplified bsd license
bsd; 1; license; bsd(?: style)? licen[cs]ed?
gpl-3.0-or-later; 3; later; gnu general public license(?: as published by the free software foundation)?(?: either)? version 3 (?:of the license )?or (?:at your option )?any later
gpl-2.0-or-later; 3; later; gnu general public license(?: as published by the free software foundation)?(?: either)? version 2 (?:of the license )?or (?:at your option )?any later
gpl-3.0; 3; general public; licensed under the gnu general public license(?: version)? v?3(?: 0)?
gpl-2.0; 3; general public; licensed under the gnu general public license(?: version)? v?2(?: 0)?
gpl-3.0; 3; general public; released under the gnu general public license(?: version)? v?3(?: 0)?
gpl-2.0; 3; general public; released under the gnu general public license(?: version)? v?2(?: 0)?
gnu-gpl; 3; general public; licensed under the gnu general public license
gnu-gpl; 3; general public; redistribute it and or modify it under the terms of the gnu general public license
gpl-3.0; 2; general public; gnu general public license(?: version)? v?3(?: 0)?
gpl-2.0; 2; general public; gnu general public license(?: version)? v?2(?: 0)?
gpl-1.0; 2; general public; gnu general public license(?: version)? v?1(?: 0)?
gnu-gpl; 1; general public; gnu general public license
gpl-3.0; 2; gpl; gnu gpl(?: version)? v?3(?: 0)?
gpl-2.0; 2; gpl; gnu gpl(?: version)? v?2(?: 0)?
gnu-gpl; 1; gpl; gnu gpl
gpl-3.0; 3; gpl; licensed under (?:the )?gpl ?v?3(?: 0)?
gpl-2.0; 3; gpl; licensed under (?:the )?gpl ?v?2(?: 0)?
gpl-3.0-or-later; 2; later; gpl v?3(?: 0)? or (?:any )?later
gpl-2.0-or-later; 2; later; gpl v?2(?: 0)? or (?:any )?later
gpl-3.0; 2; 3; gpl v?3(?: 0)?
gpl-2.0; 2; 2; gpl v?2(?: 0)?
gpl-3.0; 2; gplv3; gplv3
gpl-2.0; 2; gplv2; gplv2
lgpl-3.0; 3; lesser; licensed under the gnu lesser general public license(?: version)? v?3(?: 0)?
lgpl-2.1; 3; lesser; licensed under the gnu lesser general public license(?: version)? v?2 1
lgpl; 3; lesser; licensed under the gnu lesser general public license
lgpl-3.0; 2; lesser; gnu lesser general public license(?: version)? v?3(?: 0)?
lgpl-2.1; 2; lesser; gnu lesser general public license(?: version)? v?2 1
lgpl-2.0; 2; library; gnu library general public license(?: version)? v?2(?: 0)?
lgpl; 1; general public; gnu (?:lesser|library) general public license
lgpl-3.0; 2; 3; lgpl v?3(?: 0)?
lgpl-2.1; 2; 2 1; lgpl v?2 1
lgpl-2.0; 2; 2 0; lgpl v?2 0
lgpl; 1; lgpl; lgpl
agpl-3.0; 3; affero; licensed under the gnu affero general public license(?: version)? v?3(?: 0)?
agpl-3.0; 2; affero; gnu affero general public license(?: version)? v?3(?: 0)?
agpl; 1; affero; gnu affero general public license
agpl-3.0; 2; 3; agpl v?3(?: 0)?
agpl; 1; agpl; agpl
gfdl-1.3; 2; documentation; gnu free documentation license(?: version)? 1 3
gfdl-1.2; 2; documentation; gnu free documentation license(?: version)? 1 2
gfdl-1.1; 2; documentation; gnu free documentation license(?: version)? 1 1
gfdl; 1; documentation; gnu free documentation license
gfdl-1.3; 2; 1 3; gfdl v?1 3
gfdl-1.2; 2; 1 2; gfdl v?1 2
gfdl-1.1; 2; 1 1; gfdl v?1 1
gfdl; 1; gfdl; gfdl
mpl-2.0; 3; mozilla; subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-1.1; 3; mozilla; subject to the mozilla public license version 1 1
mpl-2.0; 3; mozilla; licensed under the mozilla public license(?: version)? v?2 0
mpl-2.0; 2; 2 0; mozilla public license(?: version)? v?2 0
mpl-1.1; 2; 1 1; mozilla public license(?: version)? v?1 1
mpl-1.0; 2; 1 0; mozilla public license(?: version)? v?1 0
mpl; 1; public license; mozilla public license
mpl-2.0; 2; 2 0; mpl 2 0
epl-2.0; 2; 2 0; eclipse public license(?: version)?(?: v)? ?2 0
epl-1.0; 2; 1 0; eclipse public license(?: version)?(?: v)? ?1 0
epl; 1; public license; eclipse public license
edl-1.0; 2; distribution; eclipse distribution license(?: version)? v?1 0
cddl-1.1; 2; 1 1; common development and distribution license(?: cddl)?(?: version)? v?1 1
cddl-1.0; 2; 1 0; common development and distribution license(?: cddl)?(?: version)? v?1 0
cddl; 1; distribution license; common development and distribution license
cpl-1.0; 2; public license; common public license(?: version)? v?1 0
cpal-1.0; 2; attribution license; common public attribution license(?: version)? v?1 0
eupl-1.2; 2; 1 2; european union public licen[cs]e(?: eupl)?(?: version)? v?1 2
eupl-1.1; 2; 1 1; european union public licen[cs]e(?: eupl)?(?: version)? v?1 1
eupl; 1; public; european union public licen[cs]e
eupl-1.2; 2; 1 2; eupl v?1 2
eupl-1.1; 2; 1 1; eupl v?1 1
eupl; 1; eupl; eupl
artistic-2.0; 2; license; artistic license(?: version)? 2 0
artistic-1.0; 2; license; artistic license(?: version)? 1 0
artistic; 1; license; artistic license
perl; 3; perl; same terms as perl itself
bsl-1.0; 3; boost; distributed under the boost software license(?: version)? 1 0
bsl-1.0; 2; software license; boost software license(?: version)?(?: 1 0)?
busl-1.1; 2; source license; business source license(?: version)?(?: 1 1)?
sspl-1.0; 2; public license; server side public license(?: version)?(?: v?1)?
elastic-2.0; 2; license; elastic license(?: version)?(?: v?2(?: 0)?)?
commons-clause; 2; condition; commons clause license condition
polyform; 2; license; polyform (?:noncommercial|small business|strict|shield|perimeter|internal use) license
zlib; 3; zlib; licensed under the zlib license
zlib; 3; misrepresented; the origin of this software must not be misrepresented
zlib; 1; license; zlib(?: libpng)? license
libpng; 1; license; libpng license
unlicense; 3; public domain; this is free and unencumbered software released into the public domain
unlicense; 2; unlicense; licensed under the unlicense
unlicense; 1; unlicense; the unlicense
wtfpl; 2; public license; do what the fuck you want to public license
wtfpl; 1; wtfpl; wtfpl
cc0-1.0; 3; cc0; licensed under (?:the )?(?:creative commons )?cc0(?: 1 0)?
cc0-1.0; 3; waived; waived all copyright and related or neighboring rights
cc0-1.0; 2; cc0; cc0(?: 1 0)?(?: universal)?
cc0-1.0; 2; zero; creative commons zero(?: v?1 0)?(?: universal)?
cc-by-nc-nd-4.0; 3; nd; licensed under (?:a |the )?cc by nc nd 4 0
cc-by-nc-sa-4.0; 3; sa; licensed under (?:a |the )?cc by nc sa 4 0
cc-by-nc-4.0; 3; nc; licensed under (?:a |the )?cc by nc 4 0
cc-by-nd-4.0; 3; nd; licensed under (?:a |the )?cc by nd 4 0
cc-by-sa-4.0; 3; sa; licensed under (?:a |the )?cc by sa 4 0
cc-by-4.0; 3; by 4; licensed under (?:a |the )?cc by 4 0
cc-by-nc-nd-3.0; 3; nd; licensed under (?:a |the )?cc by nc nd 3 0
cc-by-nc-sa-3.0; 3; sa; licensed under (?:a |the )?cc by nc sa 3 0
cc-by-nc-3.0; 3; nc; licensed under (?:a |the )?cc by nc 3 0
cc-by-nd-3.0; 3; nd; licensed under (?:a |the )?cc by nd 3 0
cc-by-sa-3.0; 3; sa; licensed under (?:a |the )?cc by sa 3 0
cc-by-3.0; 3; by 3; licensed under (?:a |the )?cc by 3 0
cc-by-nc-nd-4.0; 2; nd 4; cc by nc nd 4 0
cc-by-nc-sa-4.0; 2; sa 4; cc by nc sa 4 0
cc-by-nc-4.0; 2; nc 4; cc by nc 4 0
cc-by-nd-4.0; 2; nd 4; cc by nd 4 0
cc-by-sa-4.0; 2; sa 4; cc by sa 4 0
cc-by-4.0; 2; by 4; cc by 4 0
cc-by-nc-nd-3.0; 2; nd 3; cc by nc nd 3 0
cc-by-nc-sa-3.0; 2; sa 3; cc by nc sa 3 0
cc-by-nc-3.0; 2; nc 3; cc by nc 3 0
cc-by-nd-3.0; 2; nd 3; cc by nd 3 0
cc-by-sa-3.0; 2; sa 3; cc by sa 3 0
cc-by-3.0; 2; by 3; cc by 3 0
cc-by-nc-nd; 1; nd; cc by nc nd
cc-by-nc-sa; 1; sa; cc by nc sa
cc-by-nc; 1; nc; cc by nc
cc-by-nd; 1; nd; cc by nd
cc-by-sa; 1; sa; cc by sa
cc-by-nc-nd-4.0; 2; noderivatives 4; creative commons attribution non ?commercial no ?derivatives 4 0
cc-by-nc-sa-4.0; 2; alike 4; creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-4.0; 2; commercial 4; creative commons attribution non ?commercial 4 0
cc-by-nd-4.0; 2; derivatives 4; creative commons attribution no ?derivatives 4 0
cc-by-sa-4.0; 2; alike 4; creative commons attribution share ?alike 4 0
cc-by-4.0; 2; attribution 4; creative commons attribution 4 0
cc-by-nc-nd; 1; derivatives; creative commons attribution non ?commercial no ?derivatives
cc-by-nc-sa; 1; alike; creative commons attribution non ?commercial share ?alike
cc-by-nc; 1; commercial; creative commons attribution non ?commercial
cc-by-nd; 1; derivatives; creative commons attribution no ?derivatives
cc-by-sa; 1; alike; creative commons attribution share ?alike
cc-attribution; 1; attribution; creative commons attribution
creative-commons; 1; license; creative commons (?:public )?licen[cs]e
cc-link; 2; licenses; creativecommons org licenses by(?: nc| sa| nd)*(?: [1-4] [05])?
cc0-1.0; 2; zero; creativecommons org publicdomain zero 1 0
public-domain; 3; domain; released into the public domain
public-domain; 3; domain; dedicated to the public domain
public-domain; 1; domain; public domain
odbl-1.0; 2; database; open (?:data commons )?open database license
odbl-1.0; 2; database license; open database license
odc-by-1.0; 2; attribution; open data commons attribution license
pddl-1.0; 2; dedication; open data commons public domain dedication
ogl-uk-3.0; 2; government; open government licen[cs]e(?: v?3(?: 0)?)?
ofl-1.1; 3; font; licensed under the sil open font license
ofl-1.1; 2; font; sil open font license(?: version)?(?: 1 1)?
osl-3.0; 2; software license; open software license(?: version)?(?: v)? ?3 0
afl-3.0; 2; free license; academic free license(?: version)?(?: v)? ?3 0
openssl; 1; license; openssl license
php-3.01; 2; license; php license(?: version)? 3 01
python-2.0; 2; foundation license; python software foundation license(?: version)?(?: 2)?
psf-2.0; 1; license; psf license
ruby; 1; license; ruby license
vim; 1; license; vim license
postgresql; 1; license; postgresql license
ncsa; 2; open source license; university of illinois ncsa open source license
ms-pl; 2; public license; microsoft public license
ms-rl; 2; reciprocal; microsoft reciprocal license
upl-1.0; 2; permissive; universal permissive license(?: version)?(?: 1 0)?
bigscience-openrail; 2; openrail; bigscience openrail m
openrail; 1; openrail; openrail
llama-community; 2; community license; llama (?:[23] )?community license
proprietary; 3; confidential; proprietary and confidential
proprietary; 3; prohibited; unauthorized (?:copying|use|reproduction|distribution) .{0,80}?is (?:strictly )?prohibited
proprietary; 3; permission; no part of this (?:publication|book|work|document) may be reproduced
proprietary; 3; written; without the prior written permission of
proprietary; 2; end user; end user license agreement
non-commercial; 2; purposes; for non ?commercial (?:use|purposes) only
non-commercial; 2; research; for research (?:use|purposes) only
non-commercial; 2; personal; for personal use only
rights-statement; 1; reserved; some rights reserved
rights-statement; 1; reserved; no rights reserved
copyright; 2; 20; copyright(?: c)? (?:19|20)[0-9]{2}
copyright; 2; 20; ©(?: copyright)? (?:19|20)[0-9]{2}
copyright; 1; holder; copyright holders?
spdx-tag; 3; identifier; spdx license identifier [a-z0-9]+(?: [0-9]+)*
"""

#: Labels whose identifiers mean a license only in a license field; elsewhere they are ordinary words, names or scores.
DECLARED = """
0bsd afl-3.0 apache-1.0 apache-1.1 artistic-1.0 artistic-2.0 bsl-1.0 busl-1.1 cddl-1.0 cddl-1.1 cpal-1.0 cpl-1.0
elastic-2.0 epl-1.0 epl-2.0 gpl-1.0 isc libpng mit mit-0 mpl-1.0 mpl-1.1 ms-pl ms-rl ncsa odbl-1.0 odc-by-1.0 ofl-1.1
ogl-uk-3.0 openssl osl-3.0 pddl-1.0 php-3.01 postgresql psf-2.0 python-2.0 ruby sspl-1.0 unlicense upl-1.0 vim x11 zlib
""".split()
#: Words of identifiers and exceptions that may stand in a field before a further license.
FIELD_WORDS = {"[0-9]+", "agpl", "and", "apache", "by", "cc", "cc0", "classpath", "clause", "bsd", "eupl", "exception", "exceptions",
               "gcc", "gfdl", "gpl", "later", "lgpl", "linux", "llvm", "mpl", "nc", "nd", "note", "only", "or", "sa",
               "syscall", "with", "wtfpl"} | {w for label in DECLARED for w in re.findall("[a-z0-9]*[a-z][a-z0-9]*", label)}
#: First words of the rules that read license fields.
FIELDS = {"license", "spdx"}


def _field_rules() -> list[tuple[str, str]]:
    """(label, expression) of each license that only a field declares, alone or after others joined by "and" or "or"."""
    return [(label, f"license (?:identifier )?(?:.+ (?:and|or) )?{re.sub('[-.]', ' ', label)}(?! [0-9])") for label in DECLARED]


#: Relatives of the GPL: the word in their name, and versions.
RELATIVES = {"lgpl": ("(?:lesser|library)", ("2.0", "2.1", "3.0")), "agpl": ("affero", ("3.0",))}


def _relative_rules() -> list[tuple[str, int, str, str]]:
    """(label, priority, keyword, expression) of the standard notices, which give the version after the publisher."""
    rules = []
    for family, (name, versions) in RELATIVES.items():
        for version in versions:
            number = version.replace(".0", "(?: 0)?(?! [0-9])").replace(".", " ")
            notice = (f"gnu {name} general public license(?: as published by the free software foundation)?(?: either)?"
                      f" v(?:ersion )?{number}(?: of the license)?")
            rules += [(f"{family}-{version}-or-later", 3, "later", f"{notice} or (?:at your option )?any later(?: version)?"),
                      (f"{family}-{version}", 2, "published", notice)]
    return rules


def _rule_rows() -> list[tuple[str, str, int, str, str, bool]]:
    """(first word, label, priority, keyword, expression, whether it is a fixed phrase) in order."""
    rows = [(phrase.split()[0], label, 0, phrase.split()[1], phrase, True) for phrase, label in PHRASES.items()]
    for line in RULES.strip().splitlines():
        label, priority, keyword, expression = line.split("; ", 3)
        first = expression.split(" ")[0].split("(")[0]
        rows.append((first, label, int(priority), keyword, expression, False))
    rows += [("gnu", *rule, False) for rule in _relative_rules()]
    rows += [("license", label, 2, " " + re.sub("[-.]", " ", label), expression, False) for label, expression in _field_rules()]
    return rows


#: First words of rules that ordinary text is full of, and words that stand in for them.
COMMON = {"all", "for", "do", "new", "no", "permission", "same", "some", "the", "this", "under", "without"}
TELLING = {"advertising", "apache", "bsd", "charge", "commercial", "fee", "fuck", "noncommercial", "perl", "personal",
           "reproduced", "research", "reserved", "software", "unlicense", "written"}


def telling_words() -> set[str]:
    """Words of which every text with a detection has at least one."""
    return {r[0] for r in _rule_rows()} - COMMON | TELLING


def _rules() -> Column:
    """All rules as a map from their first word to an array of rules."""
    by_word: dict[str, list] = {}
    for number, (first, label, priority, keyword, expression, fixed) in enumerate(_rule_rows()):
        by_word.setdefault(first, []).append({
            "label": label, "priority": priority, "keyword": keyword, "expression": f"^(?:{expression})(?= |$)",
            "fixed": fixed, "hides": not fixed and first not in FIELDS, "number": number})
    return F.from_json(F.lit(json.dumps(by_word)), (
        "map<string,array<struct<label:string,priority:int,keyword:string,expression:string,fixed:boolean,hides:boolean,number:int>>>"))


DETECTION = "struct<start:int,back:int,rank:int,number:int,stop:int,label:string,priority:int,fixed:boolean,hides:boolean>"


def _field(words: Column, place: Column) -> Column:
    """The word at a place and all words of the license field that follow it.

    Looks further ahead only while every word so far belongs to the field.
    """
    belongs = F.array(*(F.lit(w) for w in sorted(FIELD_WORDS | {"identifier"})))
    outside = lambda w: ~(F.array_contains(belongs, w) | w.rlike("^[0-9]+$"))
    ahead = F.slice(words, place + 1, F.size(words))
    for reach in (REACH**3, REACH**2, REACH):
        ahead = F.when(F.exists(F.slice(words, place + 2, reach - 1), outside), F.slice(words, place + 1, reach)).otherwise(ahead)

    def cut(part: Column) -> Column:
        size = F.array_position(F.transform(part, lambda w, i: (i > 0) & outside(w)), True).cast("int") - 1
        return F.when(size > 0, F.slice(part, 1, size)).otherwise(part)

    return let(ahead, cut)


def detections(words: Column) -> Column:
    """Every place where a rule holds, in the order start, longest, highest priority, rule number."""
    rules = _rules()
    first = F.array(*(F.lit(w) for w in sorted({r[0] for r in _rule_rows()})))

    def at(place: Column) -> Column:
        word = F.get(words, place)
        read = F.when(word == "license", _field(words, place)).otherwise(F.slice(words, place + 1, REACH))

        def tried(follows: Column) -> Column:
            held = F.filter(F.element_at(rules, word), lambda rule: F.contains(follows, rule["keyword"])
                            & F.regexp_substr(follows, rule["expression"]).isNotNull())
            return F.transform(held, lambda rule: detected(rule, F.size(F.split(F.regexp_substr(follows, rule["expression"]), " "))))

        def detected(rule: Column, size: Column) -> Column:
            return F.struct(
                place.alias("start"), (-size).alias("back"), (-rule["priority"]).alias("rank"), rule["number"].alias("number"),
                (place + size).alias("stop"), rule["label"].alias("label"), rule["priority"].alias("priority"), rule["fixed"].alias("fixed"),
                rule["hides"].alias("hides"))

        return let(F.array_join(read, " "), tried)

    places = F.filter(F.transform(words, lambda _, place: place), lambda place: F.array_contains(first, F.get(words, place)))
    return F.sort_array(F.flatten(F.transform(places, at)))


def outermost(found: Column) -> Column:
    """Drops detections that lie inside an earlier one of their own or a higher priority.

    Detections come sorted so that an outer one is always earlier. ``reach`` holds how
    far the detections of at least priority 1, 2 and 3 have come. Fixed phrases stay;
    they and license fields hide nothing.
    """
    def further(reach: Column, d: Column) -> Column:
        return F.when(d["hides"], F.transform(
            reach, lambda r, i: F.when(d["priority"] > i, F.greatest(r, d["stop"])).otherwise(r))).otherwise(reach)

    def kept(reach: Column, d: Column) -> Column:
        return F.when(d["fixed"] | (F.element_at(reach, F.greatest(d["priority"], F.lit(1))) < d["stop"]), d)

    judged = running(found, F.array(F.lit(0), F.lit(0), F.lit(0)), further, kept, DETECTION)
    return F.filter(judged, lambda d: d.isNotNull())


def license_notices(documents: DataFrame) -> DataFrame:
    """Finds license notices in all documents.

    Returns doc_id, n_words and notices: per detection its first word, the word after
    its last (counted from 0), label, priority and whether it is a fixed phrase. Null
    and empty texts have no words and no notices. Every row gets its own result, also
    if ids repeat or are missing.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_remove(F.split(lower, BETWEEN), "")
    telling = F.array(*(F.lit(w) for w in sorted(telling_words())))
    none = F.expr(f"cast(array() as array<{DETECTION}>)")
    return (documents.select("doc_id", words.alias("words"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.when(F.arrays_overlap("words", telling), detections(F.col("words"))).alias("found"))
            .select("doc_id", "n_words", F.when(F.size("found") > 0, outermost(F.col("found"))).otherwise(none).alias("notices")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document; score is the strength of its best notice."""
    fixed = F.filter("notices", lambda d: d["fixed"])
    starts = F.transform(fixed, lambda d: d["start"].cast("long"))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    strength = F.array_max(F.transform("notices", lambda d: F.greatest(d["priority"], F.lit(1)))) / 3
    return license_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(fixed).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(strength, F.lit(0.0)).alias("score"))
