"""Signature rules for license statements, one line each: label | tier | keyword | pattern.

Tier 1: machine-readable tags and grant texts; 2: a name with its version; 3: a
name; 4: a general phrase. A space stands for whatever stands between two words,
and texts are matched in lower case.
"""

RULES = r"""
spdx-tag | 1 | spdx | spdx license identifier [a-z0-9]+(?:[.+-][a-z0-9]+)*
apache-2.0 | 1 | apache | licensed under the apache license version 2 0
apache-2.0 | 1 | apache | you may not use this file except in compliance with the license.{0,200}apache
apache-2.0 | 2 | apache | apache (?:software )?license v(?:ersion )?2(?: 0)?
apache-2.0 | 2 | apache | apache 2 0
apache-2.0 | 2 | apache | apache org licenses license 2 0
apache-1.1 | 2 | apache | apache (?:software )?license v(?:ersion )?1 1
apache-1.0 | 2 | apache | apache (?:software )?license v(?:ersion )?1 0
apache | 3 | apache | apache (?:software )?license
mit | 1 | granted | permission is hereby granted free of charge to any person obtaining a copy
mit | 1 | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit | 2 | mit | released under the (?:terms of the )?mit license
mit | 2 | mit | licensed under the (?:terms of the )?mit license
mit | 3 | mit | mit licensed?
mit | 3 | expat | expat license
mit-0 | 2 | mit | mit no attribution
x11 | 3 | x11 | x11 license
isc | 1 | isc | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.{0,400}isc
isc | 3 | isc | isc license
bsd | 1 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | 1 | endorse | neither the name of .{1,120} nor the names of its contributors may be used to endorse
bsd-4-clause | 1 | advertising | all advertising materials mentioning features or use of this software
bsd-0-clause | 2 | bsd | (?:bsd zero clause|zero clause bsd|0bsd)(?: license)?
bsd-2-clause | 2 | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?
bsd-3-clause | 2 | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-4-clause | 2 | bsd | (?:bsd 4 clause|4 clause bsd|four clause bsd|original bsd)(?: license)?
bsd | 3 | bsd | bsd (?:style )?license
gpl-3.0 | 1 | general | this program is free software you can redistribute it.{0,200}general public license.{0,120}version 3
gpl-2.0 | 1 | general | this program is free software you can redistribute it.{0,200}general public license.{0,120}version 2
gpl-1.0 | 2 | gpl | gpl v?1(?: 0)?(?: only| or later)?
gpl-2.0 | 2 | gpl | (?:gnu )?gpl v?2(?: 0)?(?: only| or later)?
gpl-3.0 | 2 | gpl | (?:gnu )?gpl v?3(?: 0)?(?: only| or later)?
gpl-2.0 | 2 | gpl | gplv2
gpl-3.0 | 2 | gpl | gplv3
gpl-1.0 | 2 | general | (?:gnu )?general public license v(?:ersion )?1
gpl-2.0 | 2 | general | (?:gnu )?general public license v(?:ersion )?2
gpl-3.0 | 2 | general | (?:gnu )?general public license v(?:ersion )?3
gpl-name | 3 | gnu | gnu general public license
gpl-name | 3 | gpl | (?:gnu )?gpl
lgpl-2.0 | 2 | general | (?:gnu )?library general public license v(?:ersion )?2
lgpl-2.1 | 2 | general | (?:gnu )?lesser general public license v(?:ersion )?2 1
lgpl-3.0 | 2 | general | (?:gnu )?lesser general public license v(?:ersion )?3
lgpl-2.1 | 2 | lgpl | lgpl v?2 1(?: or later)?
lgpl-3.0 | 2 | lgpl | lgpl v?3(?: 0)?(?: or later)?
lgpl | 3 | general | (?:gnu )?(?:lesser|library) general public license
lgpl | 3 | lgpl | lgpl
agpl-3.0 | 2 | affero | (?:gnu )?affero general public license v(?:ersion )?3
agpl-3.0 | 2 | agpl | agpl v?3(?: 0)?
agpl-1.0 | 2 | affero | affero general public license v(?:ersion )?1
agpl | 3 | affero | affero general public license
agpl | 3 | agpl | agpl
gfdl-1.1 | 2 | documentation | free documentation license v(?:ersion )?1 1
gfdl-1.2 | 2 | documentation | free documentation license v(?:ersion )?1 2
gfdl-1.3 | 2 | documentation | free documentation license v(?:ersion )?1 3
gfdl | 3 | documentation | (?:gnu )?free documentation license
gfdl | 3 | gfdl | gfdl
mpl-2.0 | 1 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.0 | 2 | mozilla | mozilla public license v(?:ersion )?1 0
mpl-1.1 | 2 | mozilla | mozilla public license v(?:ersion )?1 1
mpl-2.0 | 2 | mozilla | mozilla public license v(?:ersion )?2(?: 0)?
mpl-2.0 | 2 | mpl | mpl 2 0
mpl | 3 | mozilla | mozilla public license
npl | 3 | netscape | netscape public license
epl-1.0 | 2 | eclipse | eclipse public license v(?:ersion )?1(?: 0)?
epl-2.0 | 2 | eclipse | eclipse public license v(?:ersion )?2(?: 0)?
epl | 3 | eclipse | eclipse public license
edl-1.0 | 3 | eclipse | eclipse distribution license
cpl-1.0 | 3 | common | common public license
ipl-1.0 | 3 | ibm | ibm public license
cddl-1.0 | 2 | cddl | cddl v?(?:ersion )?1 0
cddl-1.1 | 2 | cddl | cddl v?(?:ersion )?1 1
cddl | 3 | common | common development and distribution license
cddl | 3 | cddl | cddl
cpal-1.0 | 3 | attribution | common public attribution license
eupl-1.1 | 2 | european | european union public licen[cs]e v(?:ersion )?1 1
eupl-1.2 | 2 | european | european union public licen[cs]e v(?:ersion )?1 2
eupl | 3 | european | european union public licen[cs]e
eupl | 3 | eupl | eupl
osl-3.0 | 2 | open | open software license v(?:ersion )?3(?: 0)?
osl | 3 | open | open software license
afl-3.0 | 2 | academic | academic free license v(?:ersion )?3(?: 0)?
afl | 3 | academic | academic free license
artistic-1.0 | 2 | artistic | artistic license 1 0
artistic-2.0 | 2 | artistic | artistic license 2 0
artistic | 3 | artistic | artistic license
bsl-1.0 | 1 | boost | distributed under the boost software license
bsl-1.0 | 2 | boost | boost software license(?: v(?:ersion )?1 0)?
busl-1.1 | 2 | business | business source license(?: v?(?:ersion )?1 1)?
sspl-1.0 | 2 | server | server side public license(?: v?(?:ersion )?1)?
elastic-2.0 | 2 | elastic | elastic license(?: v?(?:ersion )?2(?: 0)?)?
unlicense | 1 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 3 | unlicense | (?:the )?unlicense
wtfpl | 3 | wtfpl | wtfpl
zlib | 1 | misrepresented | the origin of this software must not be misrepresented
zlib | 3 | zlib | zlib (?:libpng )?license
libpng | 3 | libpng | libpng license
openssl | 3 | openssl | openssl license
ssleay | 3 | ssleay | (?:original )?ssleay license
curl | 3 | curl | curl license
postgresql | 3 | postgresql | postgresql licen[cs]e
python-2.0 | 2 | python | python software foundation license(?: v(?:ersion )?2)?
python-2.0 | 3 | psf | psf license(?: agreement)?
php-3.01 | 2 | php | php license v?(?:ersion )?3 01
php | 3 | php | php license
ruby | 3 | ruby | ruby license
perl | 3 | perl | same terms as perl(?: itself)?
w3c | 3 | w3c | w3c (?:software )?(?:notice and )?license
ofl-1.1 | 2 | font | sil open font license v?(?:ersion )?1 1
ofl | 3 | font | (?:sil )?open font license
vim | 3 | vim | vim license
tcl | 3 | tcl | tcl tk license
ncsa | 3 | ncsa | (?:university of illinois )?ncsa (?:open source )?license
ms-pl | 3 | microsoft | microsoft public license
ms-rl | 3 | microsoft | microsoft reciprocal license
qpl-1.0 | 3 | public | q public license
sleepycat | 3 | sleepycat | sleepycat license
unicode | 3 | unicode | unicode (?:dfs |inc )?license(?: agreement)?
upl-1.0 | 3 | universal | universal permissive license
blueoak-1.0.0 | 3 | oak | blue oak model license
ecl-2.0 | 3 | educational | educational community license
hpnd | 3 | historical | historical permission notice and disclaimer
cecill-2.1 | 2 | cecill | cecill v?(?:ersion )?2 1
cecill-b | 2 | cecill | cecill b
cecill-c | 2 | cecill | cecill c
cecill | 3 | cecill | cecill
mulanpsl-2.0 | 3 | mulan | mulan (?:psl|permissive software license)(?: v?2)?
json | 1 | evil | the software shall be used for good not evil
beerware | 3 | beer | beer ?ware license
cc0-1.0 | 1 | waived | to the extent possible under law .{1,120} has waived all copyright
cc0-1.0 | 2 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 2 | commons | creative commons (?:zero|0)
cc-by-nc-nd-4.0 | 2 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | 2 | cc | cc by nc nd 3 0
cc-by-nc-nd | 3 | cc | cc by nc nd
cc-by-nc-sa-4.0 | 2 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | 2 | cc | cc by nc sa 3 0
cc-by-nc-sa-2.5 | 2 | cc | cc by nc sa 2 5
cc-by-nc-sa | 3 | cc | cc by nc sa
cc-by-nc-4.0 | 2 | cc | cc by nc 4 0
cc-by-nc-3.0 | 2 | cc | cc by nc 3 0
cc-by-nc | 3 | cc | cc by nc
cc-by-nd-4.0 | 2 | cc | cc by nd 4 0
cc-by-nd | 3 | cc | cc by nd
cc-by-sa-4.0 | 2 | cc | cc by sa 4 0
cc-by-sa-3.0 | 2 | cc | cc by sa 3 0
cc-by-sa-2.5 | 2 | cc | cc by sa 2 5
cc-by-sa-2.0 | 2 | cc | cc by sa 2 0
cc-by-sa | 3 | cc | cc by sa
cc-by-4.0 | 2 | cc | cc by 4 0
cc-by-3.0 | 2 | cc | cc by 3 0
cc-by-2.5 | 2 | cc | cc by 2 5
cc-by-2.0 | 2 | cc | cc by 2 0
cc-by-nc-nd | 2 | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | 2 | commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | 2 | commons | creative commons attribution non ?commercial
cc-by-nd | 2 | commons | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | 2 | commons | creative commons attribution share ?alike
cc-by-name | 2 | commons | creative commons attribution
cc-url | 1 | creativecommons | creativecommons org licenses [a-z]+(?: [a-z]+)* [1-4] [05]
cc0-1.0 | 1 | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | 1 | creativecommons | creativecommons org publicdomain mark 1 0
creative-commons | 3 | commons | creative commons (?:licen[cs]ed?)?
odbl-1.0 | 2 | database | open (?:data commons open )?database license(?: v?(?:ersion )?1 0)?
odc-by-1.0 | 2 | commons | open data commons attribution license
pddl-1.0 | 2 | dedication | public domain dedication and license
cdla-permissive | 2 | community | community data license agreement permissive
cdla-sharing | 2 | community | community data license agreement sharing
ogl-3.0 | 2 | government | open government licen[cs]e v?(?:ersion )?3(?: 0)?
ogl | 3 | government | open government licen[cs]e
openrail | 3 | openrail | (?:creativeml |bigscience )?open ?rail(?: m)?(?: license)?
us-government-work | 2 | government | work of the (?:united states|u s|us) government
public-domain | 2 | domain | (?:released|dedicated|placed) (?:in|in ?to) the public domain
public-domain | 3 | domain | (?:in|is) (?:the )?public domain
free-to-use | 4 | free | free for (?:personal|private|educational|academic|non ?commercial) use
non-commercial | 4 | commercial | (?:for )?non commercial use only
non-commercial | 4 | commercial | not for commercial use
research-only | 4 | research | for research (?:purposes|use) only
no-redistribution | 4 | redistribut | may not be (?:copied or )?redistributed
no-redistribution | 4 | redistribution | redistribution is (?:strictly )?prohibited
no-reproduction | 4 | reproduc | no part of this (?:publication|book|work|document|site|website) may be reproduced
no-reproduction | 4 | reproduc | may not be reproduced (?:in any form )?without
no-reproduction | 4 | reproduction | unauthori[sz]ed (?:copying|reproduction|use|distribution)
proprietary | 2 | proprietary | proprietary and confidential
proprietary | 3 | proprietary | proprietary (?:license|software|information)
confidential | 4 | confidential | (?:strictly|company|commercially) confidential
no-derivatives | 4 | derivative | no derivative works
trade-secret | 4 | trade | trade secrets? of
evaluation-only | 4 | evaluation | for evaluation (?:purposes )?only
eula | 3 | user | end user licen[cs]e agreement
terms-of-use | 4 | terms | subject to (?:the|our) terms (?:of (?:use|service)|and conditions)
no-scraping | 4 | mining | text and data mining (?:is )?(?:not permitted|prohibited|reserved)
no-ai-training | 4 | train | not be used (?:for|to) train(?:ing)?
copyright | 3 | copyright | copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
copyright | 4 | copyright | copyright (?:by|of|holder|notice|owner)
copyright | 4 | copyright | protected by copyright(?: law)?
copyright | 4 | copyright | copyright reserved
rights-reserved | 4 | rights | some rights reserved
rights-reserved | 4 | rights | no rights reserved
permission | 4 | permission | (?:used|reprinted|reproduced) (?:with|by) (?:kind )?permission
permission | 4 | permission | without (?:prior |express )?written permission
warranty-disclaimer | 4 | warranty | without warranty of any kind
warranty-disclaimer | 4 | warrant | without warranties or conditions of any kind
open-source | 4 | licen | (?:an )?open source licen[cs]ed?
dual-license | 4 | dual | dual licensed
royalty-free | 4 | royalty | royalty free(?: license)?
license-file | 4 | licen | see (?:the )?(?:file )?licen[cs]e(?: txt| md| file)? for
license-grant | 4 | licen | licensed under(?: the)?
license-grant | 4 | released | released under(?: the)?
license-grant | 4 | distributed | distributed under(?: the)?(?: terms of)?(?: the)?
license-grant | 4 | available | available under(?: the)?
"""
