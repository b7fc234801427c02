"""Signatures of software and content licences.

One line per licence, in order of priority: its label, a keyword that every
match contains, and the patterns that announce it, divided by ``;``.  Patterns
are matched against a text's words in lower case with one space between them,
so ``version 2.0`` reads ``version 2 0``.  ``LIC`` stands for either spelling
of "license".
"""

from __future__ import annotations

LIC = "licen[cs]e"

# Phrases that are always reported, wherever their words stand together.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

RULES = """
agpl-3.0-or-later | affero | (?:gnu )?affero general public LIC (?:as published by the free software foundation )?(?:either )?version 3 (?:of the LIC )?or (?:at your option )?any later version
agpl-3.0-or-later | agpl | LIC identifier agpl 3 0 or later
agpl-3.0 | affero | (?:gnu )?affero general public LIC (?:version |v )?3(?: 0)? ; (?:gnu )?affero gpl (?:version )?3 ; gnu affero general public LIC v3
agpl-3.0 | agpl | LIC identifier agpl 3 0(?: only)? ; licensed under (?:the )?(?:gnu )?agpl ?v?3(?: 0)? ; released under (?:the )?(?:gnu )?agpl ?v?3(?: 0)?
agpl-1.0 | affero | affero general public LIC (?:version )?1(?: 0)?
agpl | affero | (?:gnu )?affero general public LIC
lgpl-2.1-or-later | lesser | (?:gnu )?lesser general public LIC (?:as published by the free software foundation )?(?:either )?version 2 1 (?:of the LIC )?or (?:at your option )?any later version
lgpl-3.0-or-later | lesser | (?:gnu )?lesser general public LIC (?:as published by the free software foundation )?(?:either )?version 3 (?:of the LIC )?or (?:at your option )?any later version
lgpl-3.0 | lesser | (?:gnu )?lesser general public LIC (?:version |v )?3(?: 0)? ; (?:gnu )?lesser general public LIC v3
lgpl-2.1 | lesser | (?:gnu )?lesser general public LIC (?:version |v )?2 1 ; (?:gnu )?lesser general public LIC v2 1
lgpl-2.0 | library general | (?:gnu )?library general public LIC(?: (?:version )?2(?: 0)?)?
lgpl-3.0 | lgpl | LIC identifier lgpl 3 0(?: only| or later)? ; licensed under (?:the )?(?:gnu )?lgpl ?v?3(?: 0)?
lgpl-2.1 | lgpl | LIC identifier lgpl 2 1(?: only| or later)? ; licensed under (?:the )?(?:gnu )?lgpl ?v?2 1
lgpl | lesser | (?:gnu )?lesser general public LIC
gfdl-1.3 | free documentation | (?:gnu )?free documentation LIC (?:version )?1 3(?: or any later version)?
gfdl-1.2 | free documentation | (?:gnu )?free documentation LIC (?:version )?1 2(?: or any later version)?
gfdl | free documentation | (?:gnu )?free documentation LIC
gpl-3.0-or-later | general public | (?:gnu )?general public LIC (?:as published by the free software foundation )?(?:either )?version 3 (?:of the LIC )?or (?:at your option )?any later version
gpl-3.0-or-later | gnu gpl | gnu gpl version 3 or later
gpl-2.0-or-later | general public | (?:gnu )?general public LIC (?:as published by the free software foundation )?(?:either )?version 2 (?:of the LIC )?or (?:at your option )?any later version
gpl-2.0-or-later | gnu gpl | gnu gpl version 2 or later
gpl-2.0-with-classpath-exception | classpath exception | gpl 2 0 with classpath exception(?: 2 0)? ; general public LIC version 2 with (?:the )?classpath exception
gpl-2.0-with-linux-syscall-note | linux syscall | gpl 2 0(?: only)? with linux syscall note
gpl-3.0 | general public | (?:gnu )?general public LIC (?:version |v )?3(?: 0)? ; (?:gnu )?general public LIC v3(?: 0)? ; version 3 of the (?:gnu )?general public LIC
gpl-2.0 | general public | (?:gnu )?general public LIC (?:version |v )?2(?: 0)? ; (?:gnu )?general public LIC v2(?: 0)? ; version 2 of the (?:gnu )?general public LIC
gpl-1.0 | general public | (?:gnu )?general public LIC (?:version )?1(?: 0)?
gpl-3.0 | gpl | LIC identifier gpl 3 0(?: only)? ; (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl ?v?3(?: 0)?
gpl-2.0 | gpl | LIC identifier gpl 2 0(?: only)? ; (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl ?v?2(?: 0)?
gpl-3.0-or-later | gpl | LIC identifier gpl 3 0 or later
gpl-2.0-or-later | gpl | LIC identifier gpl 2 0 or later
gpl | gpl | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?(?:gnu )?gpl
apache-2.0 | apache | (?:licensed under the )?apache LIC (?:version |v )?2(?: 0)? ; apache software LIC (?:version )?2(?: 0)? ; LIC identifier apache 2 0 ; www apache org licenses LIC 2 0 ; apache 2 0 LIC
apache-1.1 | apache | apache (?:software )?LIC (?:version )?1 1 ; LIC identifier apache 1 1
apache-1.0 | apache | apache (?:software )?LIC (?:version )?1 0 ; LIC identifier apache 1 0
mit-0 | mit no attribution | mit no attribution(?: LIC)?
mit-0 | mit | LIC identifier mit 0
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | (?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit LIC ; LIC identifier mit ; opensource org licenses mit(?: LIC)?(?: php)? ; mit expat LIC
x11 | x11 | (?:the )?x11 LIC ; mit x11 LIC ; LIC identifier x11
isc | isc | (?:the )?isc LIC ; LIC identifier isc
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | LIC identifier 0bsd ; (?:licensed|released) under (?:the )?0bsd(?: LIC)?
0bsd | zero clause | (?:bsd )?zero clause (?:bsd )?LIC
bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd LIC ; bsd 4 clause(?: LIC)?
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledg(?:e)?ment
bsd-3-clause-clear | bsd | clear bsd LIC ; bsd 3 clause clear(?: LIC)?
bsd-3-clause | bsd | (?:new|revised|modified|3 clause|three clause) bsd LIC ; bsd 3 clause(?: LIC)?
bsd-3-clause | endorse or promote | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause-patent | bsd | bsd 2 clause plus patent(?: LIC)? ; bsd 2 clause patent(?: LIC)?
bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd LIC ; bsd 2 clause(?: LIC)?
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | bsd (?:style )?LIC ; (?:licensed|released|distributed) under (?:the )?bsd
mpl-2.0 | mozilla | mozilla public LIC (?:version |v )?2(?: 0)? ; mozilla org mpl 2 0
mpl-1.1 | mozilla | mozilla public LIC (?:version )?1 1 ; mozilla org mpl 1 1
mpl-1.0 | mozilla | mozilla public LIC (?:version )?1 0
mpl | mozilla | mozilla public LIC
mpl-2.0 | mpl | LIC identifier mpl 2 0 ; (?:licensed|released) under (?:the )?mpl ?v?2(?: 0)?
epl-2.0 | eclipse | eclipse public LIC (?:version |v )?2(?: 0)? ; eclipse org legal epl 2 0
epl-2.0 | epl | LIC identifier epl 2 0
epl-1.0 | eclipse | eclipse public LIC (?:version |v )?1(?: 0)? ; eclipse org legal epl v10
edl-1.0 | eclipse | eclipse distribution LIC(?: (?:version |v )?1(?: 0)?)?
epl | eclipse | eclipse public LIC
cddl-1.1 | common development | common development and distribution LIC (?:version )?1 1
cddl-1.0 | common development | common development and distribution LIC(?: (?:version )?1 0)?
cpl-1.0 | common public | common public LIC(?: (?:version )?1 0)?
cpal-1.0 | common public attribution | common public attribution LIC(?: (?:version )?1 0)?
ibmpl-1.0 | ibm public | ibm public LIC(?: (?:version )?1 0)?
eupl-1.2 | european union | european union public LIC (?:version |v )?(?:eupl )?(?:v ?)?1 2
eupl-1.1 | european union | european union public LIC (?:version |v )?(?:eupl )?(?:v ?)?1 1
eupl | european union | european union public LIC
eupl-1.2 | eupl | LIC identifier eupl 1 2 ; licensed under (?:the )?eupl ?v?(?: 1 2)?
cecill-2.1 | cecill | cecill (?:free software )?(?:LIC )?(?:agreement )?(?:version )?2 1
cecill-b | cecill | cecill b(?: LIC)?
cecill-c | cecill | cecill c(?: LIC)?
cecill | cecill | cecill (?:free software )?LIC
artistic-2.0 | artistic | artistic LIC (?:version )?2(?: 0)? ; LIC identifier artistic 2 0
artistic-1.0 | artistic | artistic LIC (?:version )?1(?: 0)? ; LIC identifier artistic 1 0(?: perl)?
artistic | artistic | (?:the )?(?:clarified )?artistic LIC
perl | same terms as perl | under the same terms as perl(?: itself)?
psf-2.0 | python software | python software foundation LIC(?: (?:version )?2)?
python-2.0 | python | python LIC (?:version )?2(?: 0)? ; LIC identifier python 2 0
php-3.01 | php | php LIC (?:version )?3 01 ; LIC identifier php 3 01
php-3.0 | php | php LIC (?:version )?3 0
ruby | ruby | (?:the )?ruby LIC ; under the same terms as ruby
zlib | zlib | zlib (?:libpng )?LIC ; LIC identifier zlib
zlib | altered source versions | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
libpng | png | (?:png reference library|libpng) LIC
boost-1.0 | boost | boost software LIC(?: (?:version )?1 0)? ; boost org LIC 1 0 txt
boost-1.0 | bsl | LIC identifier bsl 1 0
bsl-1.1 | business source | business source LIC(?: (?:version )?1 1)?
sspl-1.0 | server side | server side public LIC(?: (?:version |v )?1)?
elastic-2.0 | elastic | elastic LIC (?:version )?2(?: 0)? ; LIC identifier elastic 2 0
elastic | elastic | elastic LIC
commons-clause | commons clause | commons clause (?:LIC )?(?:condition )?(?:version |v )?1 0 ; commons clause
polyform-noncommercial | polyform | polyform non ?commercial LIC(?: 1 0 0)?
polyform-small-business | polyform | polyform small business LIC(?: 1 0 0)?
unlicense | unlicense | (?:the )?unlicense ; unlicense org ; LIC identifier unlicense
unlicense | public domain | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl(?: LIC)? ; LIC identifier wtfpl
wtfpl | what the fuck | do what the fuck you want to public LIC
beerware | beer | beer ?ware LIC ; the beer ware LIC
json | good not evil | the software shall be used for good not evil
ms-pl | microsoft public | microsoft public LIC
ms-rl | microsoft reciprocal | microsoft reciprocal LIC
apsl-2.0 | apple public | apple public source LIC(?: (?:version )?2 0)?
openssl | openssl | openssl (?:ssleay )?LIC ; LIC identifier openssl
openldap-2.8 | openldap | openldap public LIC(?: (?:version )?2 8)?
postgresql | postgresql | postgresql LIC ; LIC identifier postgresql
ncsa | university of illinois | university of illinois (?:ncsa )?open source LIC
w3c | w3c | w3c software (?:notice )?(?:and document )?(?:notice )?(?:and )?LIC
unicode | unicode | unicode (?:data files and software )?LIC(?: (?:v3|agreement))?
icu | icu | icu LIC
curl | curl | curl LIC
afl-3.0 | academic free | academic free LIC(?: (?:version |v )?3 0)?
osl-3.0 | open software | open software LIC(?: (?:version |v )?3 0)?
qpl-1.0 | q public | q public LIC(?: (?:version )?1 0)?
sleepycat | sleepycat | sleepycat LIC
ofl-1.1 | open font | (?:sil )?open font LIC(?: (?:version )?1 1)?
ubuntu-font | ubuntu font | ubuntu font LIC(?: (?:version )?1 0)?
oclc-2.0 | oclc | oclc research public LIC(?: 2 0)?
vim | vim | vim LIC
nasa-1.3 | nasa open | nasa open source agreement(?: (?:version )?1 3)?
blueoak-1.0.0 | blue oak | blue oak model LIC(?: 1 0 0)?
mulan-2.0 | mulan | mulan (?:permissive software LIC|psl)(?: (?:version |v )?2)?
hippocratic | hippocratic | hippocratic LIC(?: (?:version )?\\d(?: \\d)?)?
openrail | rail | (?:bigscience |creativeml )?open ?rail(?: (?:m|s|d|\\+\\+ m))? LIC
openrail | creativeml | creativeml openrail m
bigscience-rail | responsible ai | responsible ai LIC(?: (?:version )?1 0)?
llama-community | community licen | llama \\d(?: \\d)? community LIC(?: agreement)?
gemma | gemma | gemma terms of use
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)? ; LIC identifier cc0 1 0
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | publicdomain mark | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by | creative commons | creative commons attribution(?: \\d \\d)?(?: international| unported)?(?: LIC)?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: \\d \\d)?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: \\d \\d)?
cc-by-nc | cc by nc | cc by nc(?: \\d \\d)?
cc-by-nd | cc by nd | cc by nd(?: \\d \\d)?
cc-by-sa | cc by sa | cc by sa(?: \\d \\d)?
cc-by | cc by | cc by \\d \\d
cc-by-nc-nd | licenses by nc nd | creativecommons org licenses by nc nd(?: \\d \\d)?
cc-by-nc-sa | licenses by nc sa | creativecommons org licenses by nc sa(?: \\d \\d)?
cc-by-nc | licenses by nc | creativecommons org licenses by nc(?: \\d \\d)?
cc-by-nd | licenses by nd | creativecommons org licenses by nd(?: \\d \\d)?
cc-by-sa | licenses by sa | creativecommons org licenses by sa(?: \\d \\d)?
cc-by | licenses by | creativecommons org licenses by(?: \\d \\d)?
cc | creative commons | (?:under a )?creative commons LIC
odbl-1.0 | open database | open (?:data commons )?(?:open )?database LIC(?: (?:version |v )?1 0)?
odc-by-1.0 | open data commons | open data commons attribution LIC(?: (?:version |v )?1 0)?
pddl-1.0 | public domain dedication | public domain dedication and LIC(?: (?:version |v )?1 0)?
cdla-permissive | community data | community data LIC agreement permissive(?: (?:version )?\\d 0)?
cdla-sharing | community data | community data LIC agreement sharing(?: (?:version )?1 0)?
ogl-uk-3.0 | open government | open government LIC (?:version |v ?)3(?: 0)?
ogl-uk | open government | open government LIC
etalab-2.0 | etalab | (?:licence ouverte )?(?:open LIC )?etalab(?: (?:version )?2 0)?
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung(?: (?:version )?2 0)?
public-domain | public domain | (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain ; public domain dedication
free-art-1.3 | free art | free art LIC(?: 1 3)?
opl-1.0 | open publication | open publication LIC(?: (?:version |v )?1 0)?
proprietary | all rights reserved | copyright (?:c )?(?:\\d{4} )?(?:\\S+ ){0,8}all rights reserved ; all rights reserved
proprietary | proprietary | proprietary (?:and confidential|LIC|software LIC) ; confidential and proprietary
proprietary | end user | end user LIC agreement
no-commercial-use | commercial use | (?:not for|no|non) commercial use ; for non commercial use only
unknown-licence | licensed under | licensed under (?:the )?(?:terms of )?(?:the )?\\S+
unknown-licence | identifier | spdx LIC identifier \\S+
"""
