"""Detection rules for licenses and rights statements, in priority order.

Patterns match whole words in normalized text (lowercase words separated by single spaces), so "Apache-2.0" becomes
``apache 2 0``. Each table row has the form ``label ; keywords ; pattern``, and every match must contain at least one
of the keywords. Patterns support three macros: ``LICENSE`` matches both spellings, ``VERSION`` matches an optional
"version" or "v" before a number, and ``...`` matches up to eight arbitrary words.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule, evaluated only on texts that contain one of its ``keywords`` as a whole word."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION ": "(?:version |v |v)?",
    " ... ": " (?:[^ ]+ ){0,8}?",
}

# Negated license statements. Their match contains the license name, which suppresses the match on the name itself.
_NEGATION_TABLE = """
denied ; domain ; not (?:in|part of) the public domain
denied ; gpl general ; not (?:LICENSEd|released|available) under (?:the )?(?:gnu )?(?:gpl|general public LICENSE)
denied ; mit ; not (?:LICENSEd|released|available) under (?:the )?mit(?: LICENSE)?
denied ; apache ; not (?:LICENSEd|released|available) under (?:the )?apache LICENSE
denied ; commons ; not (?:LICENSEd|released|available) under (?:a |any )?creative commons(?: LICENSE)?
"""

# SPDX identifiers and license URLs.
_SPDX_ID_TABLE = """
agpl-3.0 ; spdx ; spdx LICENSE identifier agpl 3 0(?: only| or later)?
lgpl-3.0 ; spdx ; spdx LICENSE identifier lgpl 3 0(?: only| or later)?
lgpl-2.1 ; spdx ; spdx LICENSE identifier lgpl 2 1(?: only| or later)?
gpl-3.0 ; spdx ; spdx LICENSE identifier gpl 3 0(?: only| or later)?
gpl-2.0 ; spdx ; spdx LICENSE identifier gpl 2 0(?: only| or later)?
apache-2.0 ; spdx ; spdx LICENSE identifier apache 2 0
mit-0 ; spdx ; spdx LICENSE identifier mit 0
mit ; spdx ; spdx LICENSE identifier mit
bsd-3-clause ; spdx ; spdx LICENSE identifier bsd 3 clause
bsd-2-clause ; spdx ; spdx LICENSE identifier bsd 2 clause
mpl-2.0 ; spdx ; spdx LICENSE identifier mpl 2 0
epl-2.0 ; spdx ; spdx LICENSE identifier epl 2 0
bsl-1.0 ; spdx ; spdx LICENSE identifier bsl 1 0
isc ; spdx ; spdx LICENSE identifier isc
zlib ; spdx ; spdx LICENSE identifier zlib
unlicense ; spdx ; spdx LICENSE identifier unlicense
cc-by-nc-nd ; creativecommons ; creativecommons org licenses by nc nd
cc-by-nc-sa ; creativecommons ; creativecommons org licenses by nc sa
cc-by-nc ; creativecommons ; creativecommons org licenses by nc
cc-by-nd ; creativecommons ; creativecommons org licenses by nd
cc-by-sa ; creativecommons ; creativecommons org licenses by sa
cc-by ; creativecommons ; creativecommons org licenses by
cc0 ; creativecommons ; creativecommons org publicdomain zero
public-domain ; creativecommons ; creativecommons org publicdomain mark
apache-2.0 ; apache ; apache org licenses license 2 0
agpl ; gnu ; gnu org licenses agpl
lgpl ; gnu ; gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl ; gnu ; gnu org (?:licenses|copyleft) (?:old licenses )?gpl
gfdl ; gnu ; gnu org (?:licenses|copyleft) fdl
mpl-2.0 ; mozilla ; mozilla org (?:en us )?mpl 2 0
epl-2.0 ; eclipse ; eclipse org legal epl (?:2 0|v20)
epl-1.0 ; eclipse ; eclipse org legal epl v10
mit ; opensource ; opensource org licenses? mit
bsd-3-clause ; opensource ; opensource org licenses? bsd 3 clause
bsd-2-clause ; opensource ; opensource org licenses? bsd 2 clause
isc ; opensource ; opensource org licenses? isc
bsl-1.0 ; boost ; boost org license 1 0
odbl ; opendatacommons ; opendatacommons org licenses odbl
odc-by ; opendatacommons ; opendatacommons org licenses by
pddl ; opendatacommons ; opendatacommons org licenses pddl
ofl ; sil ; scripts sil org ofl
unlicense ; unlicense ; unlicense org
wtfpl ; wtfpl ; wtfpl net
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_TABLE = """
bsl-1.0 ; organization ; permission is hereby granted free of charge to any person or organization obtaining a copy
ofl ; font ; permission is hereby granted free of charge to any person obtaining a copy of the font
unicode ; unicode ; permission is hereby granted free of charge to any person obtaining a copy of the unicode
mit ; hereby ; permission is hereby granted free of charge to any person obtaining a copy
mit ; substantial ; this permission notice shall be included in all copies or substantial portions
ncsa ; deal ; to deal with the software without restriction
isc ; fee ; distribute this software for any purpose with or without fee is hereby granted provided
0bsd ; fee ; for any purpose with or without fee is hereby granted the software is provided
postgresql ; fee ; for any purpose without fee and without a written agreement is hereby granted
hpnd ; fee ; and its documentation for any purpose and without fee is hereby granted
bsd-4-clause ; advertising ; all advertising materials mentioning features or use of this software must display
bsd-3-clause ; endorse ; neither the name of ... nor the names of its contributors may be used to endorse
bsd ; redistribution ; redistribution and use in source and binary forms with or without modification
zlib ; misrepresented ; the origin of this software must not be misrepresented
zlib ; altered ; altered source versions must be plainly marked as such
apache-2.0 ; asf ; LICENSEd to the apache software foundation asf under one or more contributor
apache-1.1 ; apache ; includes software developed by the apache software foundation
openssl ; openssl ; includes software developed by the openssl project
php ; php ; this product includes php software
mpl-2.0 ; mozilla ; source code form is subject to the terms of the mozilla public LICENSE(?: v 2 0)?
mpl-2.0 ; mpl ; if a copy of the mpl was not distributed with this file
unlicense ; unencumbered ; free and unencumbered software released into the public domain
cc0 ; waived ; has waived all copyright and related or neighbou?ring rights
cc0 ; dedicated ; dedicated all copyright and related and neighbou?ring rights ... to the public domain
beerware ; beer ; you think this stuff is worth it you can buy me a beer in return
json ; evil ; the software shall be used for good not evil
blessing ; blessing ; in place of a legal notice here is a blessing
fsfap ; royalty ; with or without modification are permitted in any medium without royalty
fsful ; unlimited ; gives unlimited permission to copy (?:and or distribute|distribute and modify) it
gfdl ; invariant ; with no invariant sections (?:with )?no front cover texts
artistic ; perl ; under the same terms as perl(?: 5)? itself
ruby ; ruby ; under the same terms as ruby(?: itself)?
lppl ; lppl ; this work has the lppl maintenance status
ogl ; sector ; contains public sector information LICENSEd under the open government LICENSE
"""

# Full license names. Versioned or qualified variants come before the generic name.
_LICENSE_NAME_TABLE = """
agpl-3.0 ; affero ; (?:gnu )?affero general public LICENSE (?:as published by ... )?VERSION 3(?: 0)?
agpl ; affero ; (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl-3.0 ; lesser ; (?:gnu )?lesser general public LICENSE (?:as published by ... )?VERSION 3(?: 0)?
lgpl-2.1 ; lesser ; (?:gnu )?lesser general public LICENSE (?:as published by ... )?VERSION 2 1
lgpl-2.0 ; library ; (?:gnu )?library general public LICENSE(?: (?:as published by ... )?VERSION 2(?: 0)?)?
lgpl ; lesser ; (?:gnu )?lesser (?:general public LICENSE|gpl)
gpl-3.0 ; general ; (?:gnu )?general public LICENSE (?:as published by ... )?VERSION 3(?: 0)?
gpl-2.0 ; general ; (?:gnu )?general public LICENSE (?:as published by ... )?VERSION 2(?: 0)?
gpl-1.0 ; general ; (?:gnu )?general public LICENSE (?:as published by ... )?version 1
gpl ; gnu ; gnu (?:general )?public LICENSE
gpl ; publique ; licence publique générale(?: gnu)?
gpl ; licencia ; licencia pública general(?: de)? gnu
gfdl-1.3 ; gnu ; gnu free documentation LICENSE VERSION 1 3
gfdl-1.2 ; gnu ; gnu free documentation LICENSE VERSION 1 2
gfdl ; gnu ; gnu free documentation LICENSE
gfdl ; gnu ; gnu lizenz für freie dokumentation
cc-by-nc-nd ; attribution ; (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa ; attribution ; (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc ; attribution ; (?:creative commons )?attribution non ?commercial
cc-by-nd ; attribution ; (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa ; attribution ; (?:creative commons )?attribution share ?alike
cc-by ; attribution ; creative commons attribution
cc-by ; attribution ; attribution [1-4] [05] (?:international|unported|generic)
cc-by-nc ; namensnennung ; (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd ; namensnennung ; (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa ; namensnennung ; (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by ; namensnennung ; creative commons namensnennung
cc-by-nc ; commerciale ; (?:creative commons )?(?:attribution|paternité) pas d[ ’]utilisation commerciale
cc-by-sa ; partage ; (?:creative commons )?(?:attribution|paternité) partage dans les mêmes conditions
cc-by-nc ; comercial nocomercial ; (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc-by-sa ; igual compartirigual ; (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by ; commons ; creative commons (?:atribución|reconocimiento|paternité|attribuzione)
cc-by-nc-nd ; cc ; cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa ; cc ; cc by nc sa(?: [1-4] [05])?
cc-by-nc ; cc ; cc by nc(?: [1-4] [05])?
cc-by-nd ; cc ; cc by nd(?: [1-4] [05])?
cc-by-sa ; cc ; cc by sa(?: [1-4] [05])?
cc-by ; cc ; cc by [1-4] [05]
cc0 ; cc0 ; cc0 1 0(?: universal)?(?: public domain dedication)?
cc0 ; commons ; creative commons (?:zero|cc0)
apache-2.0 ; apache ; apache (?:software )?LICENSE VERSION 2(?: 0)?
apache-2.0 ; apache ; apache VERSION 2(?: 0)? LICENSEd?
apache-1.1 ; apache ; apache (?:software )?LICENSE VERSION 1 1
apache ; apache ; apache (?:software )?LICENSE
mit-0 ; mit ; mit no attribution(?: LICENSE)?
mit ; mit ; mit (?:style |x11 |expat )?LICENSEd?
mit ; mit ; (?:LICENSEd|released|distributed|available) under (?:the )?mit(?: LICENSE)?
mit ; mit ; (?:unter der mit lizenz|sous licence mit|bajo (?:la )?licencia mit)
mit ; expat ; expat LICENSE
x11 ; x11 ; x11 LICENSE
bsd-4-clause ; bsd ; (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: LICENSE)?
bsd-3-clause ; bsd ; (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause ; bsd ; (?:new|modified|revised) bsd LICENSE
bsd-2-clause ; bsd ; (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause ; bsd freebsd ; (?:simplified bsd|freebsd) LICENSE
0bsd ; bsd 0bsd ; (?:bsd zero clause|zero clause bsd|0bsd)(?: LICENSE)?
bsd ; bsd ; bsd (?:style |like )?LICENSEd?
isc ; isc ; isc LICENSEd?
mpl-2.0 ; mozilla ; mozilla public LICENSE VERSION 2(?: 0)?
mpl-1.1 ; mozilla ; mozilla public LICENSE VERSION 1 1
mpl ; mozilla ; mozilla public LICENSE
npl ; netscape ; netscape public LICENSE
epl-2.0 ; eclipse ; eclipse public LICENSE VERSION 2(?: 0)?
epl-1.0 ; eclipse ; eclipse public LICENSE VERSION 1(?: 0)?
epl ; eclipse ; eclipse public LICENSE
bsd-3-clause ; eclipse ; eclipse distribution LICENSE
cddl ; development ; common development and distribution LICENSE
cpal ; attribution ; common public attribution LICENSE
cpl ; common ; common public LICENSE
ipl ; ibm ; ibm public LICENSE
eupl-1.2 ; union ; european union public LICENSE VERSION 1 2
eupl ; union ; european union public LICENSE
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
cecill ; cecill ; cecill (?:free software )?LICENSE|licence cecill
artistic-2.0 ; artistic ; artistic LICENSE VERSION 2(?: 0)?
artistic ; artistic ; (?:perl|clarified) artistic LICENSE|artistic LICENSE VERSION 1 0
bsl-1.0 ; boost ; boost software LICENSE(?: VERSION 1 0)?
busl ; business ; business source LICENSE
sspl ; server ; server side public LICENSE
elastic ; elastic ; elastic LICENSE(?: VERSION 2(?: 0)?)?
fsl ; functional ; functional source LICENSE
commons-clause ; commons ; commons clause(?: LICENSE condition)?
polyform-nc ; polyform ; polyform non ?commercial(?: LICENSE)?
polyform ; polyform ; polyform (?:shield|strict|perimeter|small business|free trial|internal use)
prosperity ; prosperity ; prosperity public LICENSE
parity ; parity ; parity public LICENSE
hippocratic ; hippocratic ; hippocratic LICENSE
blueoak ; oak ; blue oak model LICENSE
afl ; academic ; academic free LICENSE
osl ; software ; open software LICENSE
ecl ; educational ; educational community LICENSE
upl ; permissive ; universal permissive LICENSE
mulan ; mulan ; mulan (?:permissive software LICENSE|psl)
ms-pl ; microsoft ; microsoft public LICENSE
ms-rl ; microsoft ; microsoft reciprocal LICENSE
rpl ; reciprocal ; reciprocal public LICENSE
apsl ; apple ; apple public source LICENSE
nasa ; nasa ; nasa open source agreement
ncsa ; ncsa ; (?:university of illinois )?ncsa open source LICENSE
psf ; python psf ; (?:python software foundation|psf) LICENSE
php ; php ; php LICENSE
ruby ; ruby ; ruby LICENSE
vim ; vim ; vim LICENSE
zpl ; zope ; zope public LICENSE
zlib ; zlib ; zlib (?:libpng )?LICENSE
libpng ; libpng ; libpng LICENSE
openssl ; openssl ssleay ; (?:openssl|ssleay) LICENSE
openldap ; openldap ; openldap public LICENSE
postgresql ; postgresql ; postgresql LICENSE
sleepycat ; sleepycat ; sleepycat (?:public )?LICENSE
ftl ; freetype ; freetype (?:project )?LICENSE
imagemagick ; imagemagick ; imagemagick LICENSE
unicode ; unicode ; unicode (?:inc )?LICENSE(?: agreement)?
w3c ; w3c ; w3c (?:software|document)(?: and document)?(?: notice and)? LICENSE
lppl ; latex ; latex project public LICENSE
ofl ; font ; (?:sil )?open font LICENSE(?: VERSION 1 1)?
ufl ; font ; ubuntu font LICENSE
cern-ohl ; cern ; cern (?:open hardware LICENSE|ohl)
solderpad ; solderpad ; solderpad hardware LICENSE
odbl ; database ; open database LICENSE
dbcl ; database ; database contents LICENSE
odc-by ; commons ; open data commons attribution LICENSE
pddl ; dedication ; public domain dedication (?:and )?LICENSE
cdla-permissive ; community ; community data LICENSE agreement permissive
cdla-sharing ; community ; community data LICENSE agreement sharing
ogl-canada ; government ; open government LICENSE canada
ogl ; government ; open government LICENSE
opl-uk ; parliament ; open parliament LICENSE
etalab ; ouverte ; licence ouverte(?: etalab)?
dl-de ; datenlizenz ; datenlizenz deutschland
opl ; publication ; open publication LICENSE
free-art ; art ; free art LICENSE|licence art libre
open-game ; game ; open game LICENSE
openrail ; rail openrail ; (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
openrail ; responsible ; responsible ai LICENSE
beerware ; beerware ware ; beer ?ware LICENSE
wtfpl ; want ; do what the [^ ]+ you want to public LICENSE
unlicense ; unlicense ; the unlicense
"""

# Statements that reserve or waive rights without naming a license.
_STATEMENT_TABLE = """
public-domain ; domain ; (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain ; domain ; this (?:work|file|text|image|code|software|book) is in the public domain
public-domain ; domain ; public domain mark
public-domain ; copyright ; no known copyright restrictions
public-domain ; reserved ; no rights reserved
public-domain ; gemeinfrei ; ist gemeinfrei
public-domain ; domaine ; (?:est|placée?) dans le domaine public
public-domain ; dominio ; (?:es de|está en el) dominio público
us-government ; government ; work of the (?:united states|u s|us) (?:federal )?government
some-reserved ; reserved ; some rights reserved
reserved ; vorbehalten ; alle rechte vorbehalten
reserved ; droits ; tous droits r[ée]serv[ée]s
reserved ; derechos ; todos los derechos reservados|reservados todos los derechos
reserved ; direitos ; todos os direitos reservados
reserved ; diritti ; tutti i diritti (?:sono )?riservati
reserved ; voorbehouden ; alle rechten voorbehouden
reserved ; wszelkie ; wszelkie prawa zastrzeżone
reserved ; reserved ; all (?:other rights|rights are) reserved
no-reproduction ; reproduced ; no part of this ... may be reproduced
no-reproduction ; rewritten ; may not be published broadcast rewritten or redistributed
no-reproduction ; prohibited ; unauthori[sz]ed (?:copying|reproduction|distribution) ... is (?:strictly )?prohibited
no-reproduction ; written ; may not be (?:copied|reproduced) ... written (?:permission|consent)
no-reproduction ; nachdruck ; nachdruck (?:verboten|nur mit genehmigung)
no-reproduction ; interdite ; reproduction (?:même partielle )?(?:est )?interdite
no-reproduction ; prohibida ; prohibida (?:su|la) reproducción
proprietary ; proprietary ; proprietary and confidential|confidential and proprietary
proprietary ; agreement ; end user LICENSE agreement
proprietary ; sold ; is LICENSEd not sold
non-commercial ; only ; for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only ; only ; for (?:academic|research|educational) (?:use|purposes) only
no-training ; train ; (?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)
no-training ; mining ; (?:reserved including|rights) (?:those )?for text and data mining
"""

# Three phrases that are weak signals on their own, but worth counting at every occurrence.
_BASE_PHRASE_TABLE = """
cc-by ; cc ; cc by
gpl ; general ; general public license
reserved ; reserved ; all rights reserved
"""

# Abbreviations and other low-confidence hints that may only be passing mentions.
_HINT_TABLE = """
agpl-3.0 ; agpl agplv3 ; agpl(?:v3| VERSION 3(?: 0)?)
lgpl-3.0 ; lgpl lgplv3 ; lgpl(?:v3| VERSION 3(?: 0)?)
lgpl-2.1 ; lgpl lgplv2 ; lgpl(?:v2| VERSION 2) 1
gpl-3.0 ; gpl gplv3 ; (?:gnu )?gpl(?:v3| VERSION 3(?: 0)?)
gpl-2.0 ; gpl gplv2 ; (?:gnu )?gpl(?:v2| VERSION 2(?: 0)?)
agpl ; agpl ; agpl
lgpl ; lgpl ; lgpl
gpl ; gpl ; gnu gpl|gpl LICENSEd?|under the gpl
gfdl ; gfdl ; gfdl
mpl-2.0 ; mpl ; mpl VERSION 2(?: 0)?
epl-2.0 ; epl ; epl VERSION 2 0
cddl ; cddl ; cddl
eupl ; eupl ; eupl
sspl ; sspl ; sspl
odbl ; odbl ; odbl
wtfpl ; wtfpl ; wtfpl
cc0 ; cc0 ; cc0
cc ; commons ; creative commons(?: LICENSE| lizenz)?
copyright ; copyright ; copyright (?:c |© )?(?:19|20)[0-9]{2}
copyright ; © ; © (?:19|20)[0-9]{2}
"""


def _parse_rules(table: str, confidence: float) -> tuple[LicenseRule, ...]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = (field.strip() for field in line.split(" ; "))
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(LicenseRule(label, tuple(keywords.split()), pattern, confidence))
    return tuple(rules)


BASE_RULES = _parse_rules(_BASE_PHRASE_TABLE, 0.6)
RULES = (
    *_parse_rules(_NEGATION_TABLE, 0.7),
    *_parse_rules(_SPDX_ID_TABLE, 1.0),
    *_parse_rules(_LICENSE_TEXT_TABLE, 0.95),
    *_parse_rules(_LICENSE_NAME_TABLE, 0.9),
    *_parse_rules(_STATEMENT_TABLE, 0.7),
    *BASE_RULES,
    *_parse_rules(_HINT_TABLE, 0.4),
)
