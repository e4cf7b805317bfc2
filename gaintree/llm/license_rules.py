"""Signature rules for license texts, ordered by strength.

A rule is ``label | keyword | regular expression``.  Expressions match lower-case
words that are separated by single spaces.  ``keyword`` is a plain string that
every match of the rule contains; it gates the expression.
"""

from __future__ import annotations

#: Strength of a section's rules: how sure a match is, and which of two rules wins
#: when both match the same words.
GRANT, NAMED, MENTION = 3, 2, 1

#: Sentences that grant or state a license.
GRANTS = r"""
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy( of this software)?
mit | mit license | (released|distributed|licensed|available|published|provided) under (the )?(terms of (the )?)?(expat )?mit license
isc | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | zero clause bsd | (released|licensed|distributed) under (the )?(bsd )?zero clause bsd( license)?
apache | apache license | (released|distributed|licensed|available|published|provided) under (the )?(terms of (the )?)?apache license( version [12]( [01])?)?
apache | apache org licenses | you may obtain a copy of the license at (http|https) www apache org licenses license 2 0
bsd | redistribution and use in source | redistribution and use in source and binary forms with or without modification are permitted
bsd | neither the name of | neither the name of [^ ]+( [^ ]+){0,12} nor the names of its contributors may be used to endorse
bsd | bsd license | (released|distributed|licensed|available) under (the )?(new |modified |simplified |revised |original )?([234] clause )?bsd license
bsd | bsd style license | (governed|covered|licensed) (by|under) a bsd style license
gpl | general public license | (released|distributed|licensed|available) under (the )?(terms of (the )?)?(gnu )?general public license( (version|v) [123])?
gpl | general public license | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
gpl | gpl | (released|distributed|licensed|available) under (the )?(terms of (the )?)?(gnu )?gpl( ?v ?[123])?
lgpl | lesser general public license | under the terms of the gnu lesser general public license as published by the free software foundation
lgpl | library general public license | under the terms of the gnu library general public license as published by the free software foundation
lgpl | lgpl | (released|distributed|licensed|available) under (the )?(terms of (the )?)?(gnu )?lgpl
agpl | affero general public license | under the terms of the gnu affero general public license as published by the free software foundation
agpl | agpl | (released|distributed|licensed|available) under (the )?(terms of (the )?)?(gnu )?agpl
mpl | mozilla public license | subject to the terms of the mozilla public license( v| version)?( [12])?( [01])?
mpl | mozilla public license | the contents of this file are subject to the mozilla public license version 1 [01]
epl | eclipse public license | made available under the terms of the eclipse public license( v| version)?( [12])?( 0)?
epl | eclipse public license | this program is provided under the terms of the eclipse public license
cddl | common development and distribution license | subject to the terms of the common development and distribution license
cpl | common public license | made available under the terms of the common public license
eupl | european union public licence | licensed under the european union public licence
eupl | eupl | licensed under the eupl
artistic | artistic license | (released|distributed|licensed|available) under (the )?artistic license
artistic | same terms as perl | (released|distributed|licensed|available) under (the )?same terms as perl
artistic | same terms as perl | redistribute it and or modify it under the same terms as perl itself
zlib | this software is provided as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost | boost software license | distributed under the boost software license( version 1 0)?
unlicense | unencumbered software released | this is free and unencumbered software released into the public domain
cc0 | dedicated the work to the public domain | has dedicated the work to the public domain by waiving all of (his|her|their) (or her )?rights
cc0 | cc0 | (released|distributed|licensed|available|dedicated) under (the )?(creative commons )?cc0
wtfpl | what the fuck you want to | do what the fuck you want to( public license)?
python | psf license agreement | psf license agreement for python [23]
ruby | same terms as ruby | redistribute it and or modify it under the same terms as ruby
php | php license | this source file is subject to (version [23] 0[01]? of )?the php license
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
ofl | sil open font license | this font software is licensed under the sil open font license( version 1 [01])?
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
odbl | open database license | made available under the open database license
odc-by | open data commons attribution license | made available under the open data commons attribution license
pddl | public domain dedication and license | made available under the public domain dedication and license
openrail | licensed under | licensed under (the )?[^ ]*( )?open rail ?(m|s|d)?( license)?
llama | community license agreement | llama [0-9]( [0-9])? community license agreement
cc-by | creative commons attribution | (this work|this article|this page|content|text) is (licensed|available|distributed) under (a |the )?creative commons attribution( [1-4] [05])?( international| unported| generic)?( public)? license
cc-by-sa | attribution sharealike | (licensed|available|distributed) under (a |the )?creative commons attribution sharealike( [1-4] [05])?( international| unported| generic)?( license)?
cc-by-nc | attribution noncommercial | (licensed|available|distributed) under (a |the )?creative commons attribution noncommercial( [1-4] [05])?( international| unported| generic)?( license)?
cc-by-nd | attribution noderivatives | (licensed|available|distributed) under (a |the )?creative commons attribution noderivatives( [1-4] [05])?( international| unported| generic)?( license)?
all-rights-reserved | all rights reserved | (copyright|c) ([^ ]+ ){1,8}all rights reserved
no-redistribution | may not be | may not be (reproduced|republished|redistributed|copied) (or [^ ]+ )?without (the )?(prior |express )?(prior )?(written )?(permission|consent)
no-redistribution | must not be | must not be (reproduced|republished|redistributed|copied) (or [^ ]+ )?without (the )?(prior |express )?(prior )?(written )?(permission|consent)
proprietary | confidential and proprietary | (this (document|software|file) is )?confidential and proprietary( information)?( of [^ ]+)?
"""

#: Names of licenses, without a sentence around them.
NAMES = r"""
mit | mit license | (the )?(expat )?mit license
mit | mit licence | (the )?mit licence
mit | x11 license | x11 license
isc | isc license | isc license
apache | apache license | (the )?apache license( version)?( [12])?( [01])?
apache | apache software license | (the )?apache software license( version)?( [12])?( [01])?
apache | apache 2 | apache 2( 0)?( license)?
bsd | bsd license | (new |modified |simplified |revised |original )?([234] clause )?bsd license
bsd | clause bsd | [234] clause bsd
gpl | general public license | gnu general public license( (version|v) [123])?( or (any )?later( version)?)?
gpl | gplv | gplv[123]( or later)?
gpl | gpl | gnu gpl( v?[123])?
lgpl | lesser general public license | (gnu )?lesser general public license( (version|v) [23])?( [01])?
lgpl | library general public license | (gnu )?library general public license( (version|v) 2)?
lgpl | lgpl | lgpl( ?v?[23])?( 1)?
agpl | affero general public license | (gnu )?affero general public license( (version|v) [13])?
agpl | agpl | agpl( ?v?3)?
mpl | mozilla public license | mozilla public license( version| v)?( [12])?( [01])?
mpl | mpl | mpl [12] [01]
epl | eclipse public license | eclipse public license( version| v)?( [12])?( 0)?
epl | epl | epl [12] 0
edl | eclipse distribution license | eclipse distribution license( v)?( 1 0)?
cddl | common development and distribution license | common development and distribution license( version)?( 1 [01])?
cddl | cddl | cddl( 1 [01])?
cpl | common public license | common public license( version)?( 1 0)?
cpal | common public attribution license | common public attribution license( version)?( 1 0)?
eupl | european union public licence | european union public licence( v)?( 1 [012])?
eupl | eupl | eupl( v)?( ?1 [012])?
artistic | artistic license | artistic license( [12] 0)?
zlib | zlib license | zlib license
zlib | zlib libpng license | zlib libpng license
libpng | libpng license | libpng license
boost | boost software license | boost software license( version)?( 1 0)?
unlicense | unlicense | (the )?unlicense
cc0 | cc0 | cc0( 1 0)?( universal)?
wtfpl | wtfpl | wtfpl
python | python software foundation license | python software foundation license( version 2)?
ruby | ruby license | ruby license
php | php license | php license( version)?( 3 0[01]?)?
perl | perl license | perl license
openssl | openssl license | openssl license
curl | curl license | curl license
postgresql | postgresql license | postgresql license
ofl | open font license | (sil )?open font license( version)?( 1 [01])?
gfdl | free documentation license | (gnu )?free documentation license( version)?( 1 [123])?
gfdl | gfdl | gfdl
odbl | open database license | open database license( v)?( 1 0)?
odbl | odbl | odbl
odc-by | open data commons attribution | open data commons attribution( license)?
pddl | public domain dedication | (open data commons )?public domain dedication( and license)?
cecill | cecill | cecill( [abc])?( [12] [01])?( license)?
mulan | mulan | mulan (psl|permissive software license)( v)?( ?[12])?
ms-pl | microsoft public license | microsoft public license
ms-rl | microsoft reciprocal license | microsoft reciprocal license
apsl | apple public source license | apple public source license( version)?( [12] [0-2])?
qpl | q public license | q public license( version)?( 1 0)?
ipl | ibm public license | ibm public license( version)?( 1 0)?
osl | open software license | open software license( v)?( ?[123] 0)?
afl | academic free license | academic free license( v)?( ?[123] [012])?
nasa | nasa open source agreement | nasa open source agreement( 1 3)?
upl | universal permissive license | universal permissive license( v)?( 1 0)?
bsl | business source license | business source license( 1 1)?
sspl | server side public license | server side public license( v)?( ?1)?
elastic | elastic license | elastic license( 2 0)?
polyform | polyform | polyform [^ ]+ license( 1 0 0)?
commons-clause | commons clause | commons clause( license)?( condition)?
openrail | openrail | (creativeml |bigscience |bigcode )?openrail( ?[+]{0,2}m)?( license)?
llama | llama license | llama license
llama | llama 2 | llama 2 ?license
llama | llama 3 | llama 3 ?license
gemma | gemma terms of use | gemma terms of use
ogl | open government licence | open government licence( v)?( ?[123])?( 0)?
ogl-ca | open government licence canada | open government licence canada
etalab | licence ouverte | licence ouverte( open licence)?( version)?( [12])?( 0)?
dl-de | datenlizenz deutschland | datenlizenz deutschland( namensnennung| zero)?( version)?( 2 0)?
"""

#: Wording that points to terms of use without naming a license.
MENTIONS = r"""
public-domain | public domain | (in|into|to|within) the public domain
public-domain | public domain | public domain (work|book|text|image|mark)s?
all-rights-reserved | all rights reserved | all rights reserved
all-rights-reserved | alle rechte vorbehalten | alle rechte vorbehalten
all-rights-reserved | todos los derechos reservados | todos los derechos reservados
all-rights-reserved | tous droits réservés | tous droits réservés
no-redistribution | without permission | (do not|no) (copy|copying|reproduction|redistribution) without permission
noncommercial | non commercial use only | for (personal and )?non commercial use only
noncommercial | noncommercial use only | for (personal and )?noncommercial use only
noncommercial | personal use only | for personal use only
research-only | research purposes only | for (academic |scientific )?(and )?research purposes only
research-only | research use only | for research use only
no-derivatives | no derivative works | no derivative works
attribution | attribution required | attribution required
fair-use | fair use | under (the )?fair use( doctrine)?
open-source | open source license | an? (osi approved )?open source license
copyleft | copyleft | copyleft( license)?
proprietary | proprietary license | proprietary license
proprietary | commercial license | commercial license
eula | end user license agreement | end user license agreement
eula | eula | eula
"""

#: Terms of Creative Commons licenses, as abbreviated and as written out.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(ative)?s?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s?",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _parse(section: str, strength: int) -> list[tuple[str, str, int, str]]:
    rows = [[part.strip() for part in line.split(" | ")] for line in section.strip().splitlines()]
    return [(label, keyword, strength, pattern) for label, keyword, pattern in rows]


def rules() -> list[tuple[str, str, int, str]]:
    """All rules as ``(label, keyword, strength, pattern)``, strongest first.

    Creative Commons licenses are made from their terms: each by abbreviation and
    by name, with each version and without one.
    """
    commons = []
    for terms, name in CC_TERMS.items():
        short = terms.replace("-", " ")
        for version in CC_VERSIONS:
            commons += [(f"cc-{terms}", f"cc {short}", NAMED, f"cc {short} {version}"),
                        (f"cc-{terms}", "creative commons", NAMED, f"creative commons {name} {version}")]
        commons += [(f"cc-{terms}", f"cc {short}", NAMED, f"cc {short}"),
                    (f"cc-{terms}", "creative commons", NAMED, f"creative commons {name}")]
    return _parse(GRANTS, GRANT) + _parse(NAMES, NAMED) + commons + _parse(MENTIONS, MENTION)
