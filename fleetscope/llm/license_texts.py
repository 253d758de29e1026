"""Names, phrases and texts by which common licences are told, by SPDX identifier."""

from __future__ import annotations

#: Usual names. Of licences with versions, each name has its version.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "CDDL-1.0": ["Common Development and Distribution License, Version 1.0"],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL, Version 1.2"],
}


def _add_versions() -> None:
    for short, name, versions in (
        ("Apache", "Apache License", ("1.0", "1.1", "2.0")),
        ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
        ("EPL", "Eclipse Public License", ("1.0", "2.0")),
        ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "GNU Library General Public License", ("2.0",)),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ):
        for version in versions:
            numbers = dict.fromkeys([version, version.removesuffix(".0")])
            own = NAMES.setdefault(f"{short}-{version}", [])
            for v in numbers:
                own += [f"{name}, version {v}", f"{name} {v}", f"{name} v{v}", f"{name}, v. {v}"]
                own += [f"{short} {v}", f"{short} v{v}", f"{short}v{v}", f"GNU {short} v{v}", f"GNU {short} version {v}"]
                own += [f"{short} License {v}"] if short == "Apache" else [f"version {v} of the {name}"]
    terms = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(terms[t] for t in kind.split("-"))
        for version, region in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            NAMES[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {name} {version}", f"Creative Commons {name} {version} {region} License"]


_add_versions()

#: Ways in which a notice brings in a name.
PHRASES = ("under {}", "under the {}", "under a {}", "terms of the {}", "subject to the {}")

#: Notices and titles that have a form of their own.
NOTICES: dict[str, list[str]] = {
    "MIT": ["licensed under MIT"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MPL-2.0": ["Mozilla Public License Version 2.0 1. Definitions"],
    "MPL-1.1": ["Mozilla Public License Version 1.1 1. Definitions"],
    "EPL-2.0": ["Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS"],
    "EPL-1.0": ["Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal Statement of Purpose"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "Artistic-1.0": ["The Artistic License Preamble The intent of this document is to state the conditions"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
}
for _kind, _name, _versions in (("GPL", "", "123"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")):
    for _version in _versions:
        _id = f"{_kind}-{_version if '.' in _version else _version + '.0'}"
        _head = f"terms of the GNU {_name}General Public License as published by the Free Software Foundation"
        NOTICES[_id] += [f"{_head}; either version {_version} of the License", f"{_head}, version {_version}"]
#: First sentences of licence texts, by which a text without its title is known.
for _id, _sentence in (
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of works"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"),
    ("GFDL-1.3", "The purpose of this License is to make a manual, textbook, or other functional and useful document free in the sense of freedom"),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights"),
    ("Artistic-1.0", "The intent of this document is to state the conditions under which a Package may be copied"),
    ("Apache-2.0", "License shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document"),
):
    NOTICES[_id].append(_sentence)

#: Notices that name no version or licence. They count only where no other notice is found.
VAGUE: dict[str, list[str]] = {
    "GPL-1.0-or-later": ["under the GNU General Public License", "terms of the GNU General Public License", "under the GPL"],
    "LGPL-2.0-or-later": ["under the GNU Lesser General Public License", "terms of the GNU Lesser General Public License", "under the LGPL"],
    "Apache-2.0": ["under the Apache License"],
    "BSD-3-Clause": ["governed by a BSD-style license", "under the BSD License"],
    "LicenseRef-Proprietary": ["All rights reserved"],
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

#: Texts of licences that are told by their wording. Of texts that begin alike, the usual one comes first.
TEXTS: dict[str, str] = {
    "MIT": f"""{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be
    included in all copies or substantial portions of the Software. {_AS_IS}""",
    "MIT-0": f"{_MIT}. {_AS_IS}",
    "BSD-3-Clause": f"""{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission. {_BSD_AS_IS}""",
    "BSD-2-Clause": f"{_BSD} {_BSD_AS_IS}",
    "ISC": f"""{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.
    {_ISC_AS_IS}""",
    "0BSD": f"{_ISC}. {_ISC_AS_IS}",
    "HPND": """Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without
    fee is hereby granted, provided that the above copyright notice appear in all copies and that both that copyright notice and
    this permission notice appear in supporting documentation""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
    held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
    for any purpose, including commercial applications, and to alter it and redistribute it freely""",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
    software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute,
    execute, and transmit the Software""",
}

#: Words that tell licences and versions apart. A notice has exactly those of its template.
DECIDING = frozenset(
    """1 2 3 4 5 v1 v2 v3 v4 gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3 apachev1 apachev2 mplv1 mplv2 eplv1 eplv2 apache mit isc zlib
    unlicense boost bsl bsd 0bsd simplified cc0 cc creative mozilla mpl eclipse epl gnu gpl lgpl agpl library lesser affero artistic
    cddl eupl european noncommercial nc sharealike sa noderivatives nd python free""".split()
)
#: Words that make the mention of a licence a notice.
GRANTING = frozenset("under terms subject identifier governed".split())


def phrases() -> list[tuple[str, int, str]]:
    """Every notice as licence, rank and wording; those of a lower rank count only where none of a higher one is found."""
    found = [(own, 1, phrase.format(name)) for own, names in NAMES.items() for name in names for phrase in PHRASES]
    found += [(own, 1, line) for own, lines in NOTICES.items() for line in lines]
    found += [(own, 1, f"SPDX-License-Identifier: {own}") for own in dict.fromkeys([*NAMES, *TEXTS])]
    return found + [(own, -(own == "LicenseRef-Proprietary"), line) for own, lines in VAGUE.items() for line in lines]
