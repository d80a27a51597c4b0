"""Signature rules for licences and copyright notices, ordered by decreasing confidence.

A signature is a regular expression matched against a text's lower-cased words joined by single
spaces, so "CC BY-NC 4.0" is normalized to ``cc by nc 4 0``. Each table line below has a label, a
keyword that must be present for the rule to be evaluated, and the signature. Keywords and first
words may list alternatives. The label ``-`` marks a known false positive. Signatures support three
macros:

- ``LICENSE`` matches either spelling of that word.
- ``CC`` matches "Creative Commons" or its initials.
- ``<2.0>`` matches a version, such as "version 2.0", "v2" or "2.0".
"""

import math
import re
from dataclasses import dataclass, field

# Captures one regex token or group opener, followed by its optional quantifier.
_REGEX_TOKEN = re.compile(
    r"(\((?:\?(?:<?[=!]|<\w+>|[\w-]*:|>))?|\[(?:\\.|[^]\\])+]|\\\w\{\w+}|\\x..|\\u....|\\?.)"
    r"(?:([*+?]|\{[\d,]+})[?+]?)?"
)


@dataclass(frozen=True)
class Rule:
    """A ``pattern`` evaluated at each of its ``first_words`` in texts containing any of ``keywords``.

    The pattern is applied to a window of ``max_words`` words, an upper bound on its match length.
    Patterns that can match an unbounded number of words are rejected.
    """

    label: str | None
    score: float
    keywords: tuple[str, ...]
    first_words: tuple[str, ...]
    pattern: str
    max_words: int = field(init=False)

    def __post_init__(self):
        if (max_spaces := _max_spaces(self.pattern)) == math.inf:
            raise ValueError(
                rf"give each gap a limit, as in ( \S+){{0,9}}: {self.pattern}"
            )
        object.__setattr__(self, "max_words", max_spaces + 1)


def parse_rules(score: float, table: str) -> tuple[Rule, ...]:
    """Parse one rule per line of ``table``, assigning each the confidence ``score``."""
    rules = []
    for line in table.strip().splitlines():
        label, keywords, signature = line.split(maxsplit=2)
        signature = re.sub(r" <([\d.]+)>", _version_pattern, signature).replace(
            "LICENSE", "licen[cs]e"
        )
        signature = signature.replace("CC", "(cc|creative commons)")
        prefix = re.match(r"(\w+|\([\w |]+\))(?= |\(+ |$)", signature)
        if not prefix:
            raise ValueError(
                f"a signature must start with a word or a choice of phrases: {line}"
            )
        first_words = tuple(
            phrase.split()[0] for phrase in prefix[1].strip("()").split("|")
        )
        rule_label = None if label == "-" else label
        rules.append(
            Rule(rule_label, score, tuple(keywords.split("|")), first_words, signature)
        )
    return tuple(rules)


def _version_pattern(number: re.Match) -> str:
    version_regex = re.sub(" 0$", "( 0)?", number[1].replace(".", " "))
    return rf"( version| ver| v)? v?{version_regex}"


def _max_spaces(pattern: str) -> float:
    """Return an upper bound on the number of spaces a pattern can match."""
    # One entry per open group, holding the running space count of each of its alternatives.
    group_stack = [[0]]
    for token, quantifier in _REGEX_TOKEN.findall(pattern):
        if token.startswith("("):
            group_stack.append([0])
        elif token == "|":
            group_stack[-1].append(0)
        elif n_spaces := (
            max(group_stack.pop()) if token == ")" else _max_token_spaces(token)
        ):
            is_unbounded = quantifier.endswith(("*", "+", ",}"))
            max_repeats = max(map(int, re.findall(r"\d+", quantifier)), default=1)
            group_stack[-1][-1] += math.inf if is_unbounded else n_spaces * max_repeats
    return max(group_stack[0])


def _max_token_spaces(token: str) -> float:
    if re.fullmatch(r"\\[1-9k]", token):
        return math.inf
    try:
        return int(re.fullmatch(token, " ") is not None)
    except re.error:
        # Python cannot parse Java-only character classes, so assume they can match a space.
        return 1


_FALSE_POSITIVES = """
- plate|plates (mit|bsd|isc|apache) LICENSE plates?
- email|mail|fax|post|mistake|default cc by (email|e mail|mail|fax|post|mistake|default)
- domain public domain (names?|controllers?|suffix|registry)
- domain not( yet)? in the public domain
- gpl (not|never)( licensed| released| distributed)? under( the)?( gnu)? gpl
- gpl (gpl|non) (gpl )?(compatible|incompatible|compatibility)
- mit (not|never)( licensed| released| distributed)? under( the)? mit( LICENSE)?
- apache (not|never)( licensed| released| distributed)? under( the)? apache( LICENSE)?
"""

_LEGAL_TEXTS = r"""
mit hereby permission is hereby granted free of charge to any person obtaining a copy
mit substantial this permission notice shall be included in all copies or substantial portions
isc distribute permission to use copy modify and( or)? distribute this software for any purpose with
bsd redistribution redistribution and use in source and binary forms with or without modification
bsd redistributions redistributions of source code must retain the above copyright notice
bsd redistributions redistributions in binary form must reproduce the above copyright notice
bsd-3-clause neither neither the names? of( \S+){1,12} nor the names of( \S+){1,4} may be used to
bsd-4-clause advertising all advertising materials mentioning features or use of this software
apache-2.0 compliance you may not use this file except in compliance with the LICENSE you may obtain
apache-2.0 asf licensed to the apache software foundation asf under one or more contributor
apache-2.0 reproduction terms and conditions for use reproduction and distribution
gpl-2.0 gnu gnu general public LICENSE as published by the free software foundation( either)? <2.0>
gpl-3.0 gnu gnu general public LICENSE as published by the free software foundation( either)? <3.0>
gpl-3.0 copyleft gnu general public LICENSE is a free copyleft LICENSE for software
lgpl-2.0 gnu gnu library general public LICENSE as published by( \S+){4,5} <2.0>
lgpl-2.1 lesser gnu lesser general public LICENSE as published by( \S+){4,5} <2.1>
lgpl-3.0 lesser gnu lesser general public LICENSE as published by( \S+){4,5} <3.0>
agpl-3.0 affero gnu affero general public LICENSE as published by( \S+){4,5} <3.0>
gfdl invariant with no invariant sections (with )?no front cover texts
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public LICENSE v 2 0
epl eclipse the accompanying program is provided under the terms of this eclipse public LICENSE
cddl cddl when distributing covered code include this cddl header in each file
bsl-1.0 hereby permission is hereby granted free of charge to any person or organization obtaining
zlib misrepresented the origin of this software must not be misrepresented
zlib plainly altered source versions must be plainly marked as such
unlicense unencumbered this is free and unencumbered software released into the public domain
cc0 waived has waived all copyright and related or neighbou?ring rights
ofl font to any person obtaining a copy of the font software
postgresql fee without fee and without a written agreement is hereby granted
python psf this LICENSE agreement is between the python software foundation psf
beerware beer you can buy me a beer in return
json evil the software shall be used for good not evil
hpnd supporting that copyright notice and this permission notice appear in supporting documentation
fsfap royalty are permitted in any medium without royalty provided the copyright notice
artistic semblance maintains some semblance of artistic control over the development
ms-pl governs this LICENSE governs use of the accompanying software
openssl openssl this product includes software developed by the openssl project
x11 consortium the name of the x consortium shall not be used in advertising
"""

_URLS = r"""
cc-by creativecommons creativecommons org licenses by
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd creativecommons creativecommons org licenses by (nc nd|nd nc)
cc0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
apache-2.0 apache apache org licenses license 2 0
apache-1.1 apache apache org licenses license 1 1
gpl gnu gnu org (licenses|copyleft) gpl
gpl-2.0 gnu gnu org licenses( old licenses)? gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
lgpl gnu gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
agpl gnu gnu org licenses agpl
gfdl gnu gnu org (licenses|copyleft) fdl
mit opensource opensource org licenses? mit
isc opensource opensource org licenses? isc
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
mpl-2.0 mozilla mozilla org( en us)? mpl 2 0
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (2 0|v20)
bsl-1.0 boost boost org license 1 0
unlicense unlicense unlicense org
wtfpl wtfpl wtfpl net
ofl ofl scripts sil org ofl
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
pddl opendatacommons opendatacommons org licenses pddl
ogl nationalarchives nationalarchives gov uk doc open government licence
"""

_EXACT_NAMES = r"""
cc-by-sa cc cc by sa
cc-by-nd cc cc by nd
cc-by-nc cc cc by nc
cc-by-nc-sa cc cc by (nc sa|sa nc)
cc-by-nc-nd cc cc by (nc nd|nd nc)
cc0 cc0 cc0( 1 0)?( universal)?( public domain dedication)?
cc0 zero CC zero
cc-by attribution CC attribution
cc-by-sa attribution CC attribution share ?alike
cc-by-nd attribution CC attribution no ?deriv\w*
cc-by-nc attribution CC attribution non ?commercial
cc-by-nc-sa attribution CC attribution non ?commercial share ?alike
cc-by-nc-nd attribution CC attribution non ?commercial no ?deriv\w*
cc-by namensnennung CC( lizenz)? namensnennung
cc-by-sa namensnennung CC( lizenz)? namensnennung weitergabe unter gleichen bedingungen
cc-by-nd namensnennung CC( lizenz)? namensnennung keine bearbeitung(en)?
cc-by-nc namensnennung CC( lizenz)? namensnennung nicht ?kommerziell
cc-by paternité CC paternité
cc-by-sa partage CC (attribution|paternité) partage dans les mêmes conditions
cc-by-nd modification CC (attribution|paternité) pas de modification
cc-by-nc commerciale CC (attribution|paternité) pas d.utilisation commerciale
cc-by atribución|reconocimiento CC (atribución|reconocimiento)
cc-by-sa igual|compartirigual CC (atribución|reconocimiento) compartir ?igual
cc-by-nc comercial|nocomercial CC (atribución|reconocimiento) no ?comercial
gpl-1.0 general (gnu general|gnu|general) public LICENSE <1.0>
gpl-2.0 general (gnu general|gnu|general) public LICENSE( gpl)? <2.0>
gpl-3.0 general (gnu general|gnu|general) public LICENSE( gpl)? <3.0>
gpl-2.0 gnu version 2( 0)? of the gnu general public LICENSE
gpl-3.0 gnu version 3( 0)? of the gnu general public LICENSE
gpl-2.0 gpl gpl <2.0>
gpl-3.0 gpl gpl <3.0>
gpl-2.0 gplv2|gpl2 (gplv2|gpl2)
gpl-3.0 gplv3|gpl3 (gplv3|gpl3)
lgpl-2.0 library (gnu library|library) general public LICENSE( lgpl)? <2.0>
lgpl-2.1 lesser (gnu lesser|lesser) general public LICENSE( lgpl)? <2.1>
lgpl-3.0 lesser (gnu lesser|lesser) general public LICENSE( lgpl)? <3.0>
lgpl-2.0 lgpl lgpl <2.0>
lgpl-2.1 lgpl lgpl <2.1>
lgpl-3.0 lgpl lgpl <3.0>
lgpl-2.0 lgplv2|lgpl2 (lgplv2|lgpl2)
lgpl-2.1 lgplv2|lgpl2 (lgplv2|lgpl2) 1
lgpl-3.0 lgplv3|lgpl3 (lgplv3|lgpl3)
agpl-1.0 affero affero general public LICENSE <1.0>
agpl-3.0 affero (gnu affero|affero) general public LICENSE( agpl)? <3.0>
agpl-3.0 agpl agpl <3.0>
agpl-3.0 agplv3|agpl3 (agplv3|agpl3)
gfdl-1.1 documentation (gnu free|free) documentation LICENSE <1.1>
gfdl-1.2 documentation (gnu free|free) documentation LICENSE <1.2>
gfdl-1.3 documentation (gnu free|free) documentation LICENSE <1.3>
gfdl-1.2 gfdl gfdl <1.2>
gfdl-1.3 gfdl gfdl <1.3>
apache-1.0 apache apache( software)? LICENSE <1.0>
apache-1.1 apache apache( software)? LICENSE <1.1>
apache-2.0 apache apache( software| public)? (LICENSE|lizenz) <2.0>
apache-2.0 apache apache <2.0> LICENSEd?
apache-2.0 apache (identifier|license|licence|licencia|under)( the)? apache <2.0>
mpl-1.0 mozilla mozilla public LICENSE <1.0>
mpl-1.1 mozilla mozilla public LICENSE( mpl)? <1.1>
mpl-2.0 mozilla mozilla public LICENSE( mpl)? <2.0>
mpl-1.1 mpl mpl <1.1>
mpl-2.0 mpl mpl <2.0>
epl-1.0 eclipse eclipse public LICENSE( epl)? <1.0>
epl-2.0 eclipse eclipse public LICENSE( epl)? <2.0>
epl-1.0 epl epl v?1 0
epl-2.0 epl epl v?2 0
cddl-1.0 cddl cddl <1.0>
cddl-1.1 cddl cddl <1.1>
eupl-1.1 eupl eupl <1.1>
eupl-1.2 eupl eupl <1.2>
artistic-1.0 artistic artistic LICENSE <1.0>
artistic-2.0 artistic artistic(( LICENSE) <2.0>| 2 0)
afl-2.1 academic academic free LICENSE <2.1>
afl-3.0 academic academic free LICENSE <3.0>
osl-3.0 osl osl <3.0>
ecl-2.0 educational educational community LICENSE <2.0>
bsl-1.0 boost boost software LICENSE( <1.0>)?
bsl-1.0 bsl bsl 1 0
busl-1.1 busl busl <1.1>
ofl-1.1 font (sil open|open) font LICENSE <1.1>
ofl-1.1 ofl ofl <1.1>
lppl-1.3 lppl lppl <1.3>c?
cecill-2.1 cecill cecill <2.1>
cecill-b cecill cecill b
cecill-c cecill cecill c
elastic-2.0 elastic elastic LICENSE <2.0>
mulanpsl-2.0 mulan|mulanpsl (mulan psl|mulanpsl) <2.0>
0bsd 0bsd 0bsd
0bsd bsd (bsd zero clause|zero clause bsd)( LICENSE)?
bsd-2-clause bsd bsd (2|two) clause
bsd-2-clause bsd (2|two) clause bsd( LICENSE)?
bsd-2-clause simplified|freebsd (simplified bsd|freebsd) LICENSE
bsd-3-clause bsd bsd (3|three) clause
bsd-3-clause bsd (3|three) clause bsd( LICENSE)?
bsd-3-clause bsd (new|modified|revised) bsd LICENSE
bsd-4-clause bsd bsd (4|four) clause
bsd-4-clause bsd (original|old) bsd LICENSE
mit-0 attribution mit no attribution
"""

_NAMES = r"""
mit license|licence|lizenz mit( x11| expat| style| open source)? (LICENSE|lizenz)
mit licensed|licenced mit LICENSEd
mit under (licensed|licenced|released|distributed|available) under( the)? mit
mit license|licence|licencia (license|licence|licencia)( identifier)? mit
mit expat expat LICENSE
isc isc isc LICENSE
isc isc (license|licence)( identifier)? isc
x11 x11 x11 LICENSE
bsd bsd bsd( style| like)? (LICENSEd?|lizenz)
bsd bsd (license|licence|licencia) bsd
apache apache apache( software)? (LICENSEd?|lizenz)
gpl gnu gnu( general)? public LICENSE
gpl licence general public licence
gpl gnu gnu gpl
gpl générale licence publique générale( gnu)?
gpl pública licencia pública general( de)?( gnu)?
lgpl lesser|library gnu (lesser|library)(( general)? public LICENSE| gpl)
lgpl lesser|library (lesser|library)( gnu)? general public LICENSE
agpl affero (gnu affero|affero gnu|affero)(( general)? public LICENSE| gpl)
gfdl documentation (gnu free|free) documentation LICENSE
mpl mozilla mozilla public LICENSE
npl netscape netscape public LICENSE
epl eclipse eclipse public LICENSE
edl eclipse eclipse distribution LICENSE
cpl common common public LICENSE
cpal attribution common public attribution LICENSE
cddl distribution common development and distribution LICENSE
eupl european european union public LICENSE
artistic artistic (perl|under the|terms of the) artistic LICENSE
artistic perl same terms as perl( 5)? itself
afl academic academic free LICENSE
osl software open software LICENSE
ecl educational educational community LICENSE
ms-pl microsoft microsoft public LICENSE
ms-rl reciprocal microsoft reciprocal LICENSE
apsl apple apple public source LICENSE
upl permissive universal permissive LICENSE
ncsa ncsa ncsa open source LICENSE
zlib zlib zlib( libpng)? LICENSE
zpl zope zope public LICENSE
python python python software foundation LICENSE
php php php LICENSE
ruby ruby ruby( s)? LICENSE
postgresql postgresql postgresql LICENSE
openssl openssl openssl LICENSE
openldap openldap openldap public LICENSE
sleepycat sleepycat sleepycat( public)? LICENSE
vim vim vim LICENSE
w3c w3c w3c (software|document)( and document| notice and)? LICENSE
unicode unicode unicode( inc)? LICENSE( agreement)?
lppl latex latex project public LICENSE
ofl font (sil open|open) font LICENSE
ufl ubuntu ubuntu font LICENSE
sspl server server side public LICENSE
busl business business source LICENSE
elastic elastic elastic LICENSE
commons-clause commons commons clause (LICENSE|restriction|condition)
polyform polyform polyform (noncommercial|shield|strict|small business|free trial)
hippocratic hippocratic hippocratic LICENSE
blueoak oak blue oak model LICENSE
beerware beerware|ware (beerware|beer ware) LICENSE
odbl database open database LICENSE
odc-by commons open data commons attribution
pddl dedication public domain dedication (and )?LICENSE
cdla community community data LICENSE agreement
ogl government open government LICENSE
etalab ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
opl publication open publication LICENSE
free-art art free art LICENSE
free-art libre licence art libre
openrail openrail|rail (openrail|open rail) (m|LICENSE)
public-domain domain (released|placed|dedicated) (in|into|to) the public domain
public-domain domain this (work|file|code|software|image|text) is in the public domain
public-domain domain public domain mark
reserved vorbehalten alle rechte vorbehalten
reserved réservés tous( les)? droits( sont)? réservés
reserved reservados todos los derechos( están)? reservados
reserved reservados reservados todos los derechos
reserved reservados todos os direitos reservados
reserved riservati tutti i diritti( sono)? riservati
reserved voorbehouden alle rechten voorbehouden
reserved zastrzeżone wszelkie prawa zastrzeżone
reserved reproduced no part of this \S+ may be (reproduced|copied)
reserved unauthorized|unauthorised (unauthorized|unauthorised) copying( \S+){0,8} prohibited
proprietary proprietary (proprietary|confidential) and (confidential|proprietary)
proprietary agreement end user LICENSE agreement
non-commercial commercial|noncommercial for( personal)? non ?commercial (use|purposes) only
non-commercial commercial not for commercial use
no-training train|training may not be used (to train|for training)( \S+){0,3} models?
no-training mining text and data mining( rights)?( are| is)? (reserved|prohibited)
"""

_HINTS = """
gpl gpl gpl
lgpl lgpl lgpl
agpl agpl agpl
gfdl gfdl gfdl
cddl cddl cddl
eupl eupl eupl
cecill cecill cecill
sspl sspl sspl
odbl odbl odbl
lppl lppl lppl
wtfpl wtfpl wtfpl
unlicense unlicense unlicense
creative-commons commons creative commons
creative-commons reserved some rights reserved
public-domain domain public domain
public-domain gemeinfrei gemeinfrei
"""

# The most common notices. Reports include them even when a longer, more specific signature matches.
BASE_RULES = parse_rules(
    0.7,
    """
    cc-by cc cc by
    gpl general general public license
    reserved reserved all rights reserved
    """,
)

# In order of priority.
RULES = (
    *parse_rules(0.0, _FALSE_POSITIVES),
    *parse_rules(1.0, _LEGAL_TEXTS),
    *parse_rules(0.95, _URLS),
    *parse_rules(0.9, _EXACT_NAMES),
    *parse_rules(0.8, _NAMES),
    *BASE_RULES,
    *parse_rules(0.4, _HINTS),
)
