"""Licence texts and notices by SPDX identifier, to be found as entire texts."""

from __future__ import annotations

import re
from pathlib import Path

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_NAMES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "Artistic-1.0-Perl": ["Artistic License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "GFDL-1.2-only": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3-only": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0-only": ["GNU General Public License, version 1"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0-only": ["GNU Library General Public License, version 2"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": ["Unlicense"],
}


def _whole_texts() -> list[tuple[str, str]]:
    """The licences in ``license_files`` with the changes that copies of them show.

    A file is named by the identifier; what follows ``_`` names a variant.
    """
    texts = []
    for path in sorted(Path(__file__).with_name("license_files").glob("*.txt")):
        text, name = path.read_text(encoding="utf-8"), path.stem.split("_")[0]
        forms = [text]
        if name.startswith("BSD-"):
            title = _NAMES[name][0] + "\n"
            forms += [re.sub(r"(?m)^[123]\. ", "* ", text)]
            forms += [title + form for form in forms]
        # Many copies end with the terms, without the advice on how to apply them.
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            forms += [terms, terms + end]
        # The foundation's address before 2005.
        forms += [re.sub(r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301",
                         "59 Temple Place, Suite 330, Boston, MA 02111-1307", form) for form in forms]
        texts += [(name, form) for form in dict.fromkeys(forms)]
    return texts


def _notices() -> list[tuple[str, str]]:
    """The sentences and tags by which works refer to a licence."""
    says = ["Licensed under the {}.", "Released under the {}.", "Distributed under the {}.",
            "This work is licensed under the {}.", "This work is licensed under a {}.",
            "This project is licensed under the {}."]
    tags = [*_NAMES, *(name.replace("-only", "-or-later") for name in _NAMES if name.endswith("-only"))]
    return ([(name, say.format(title)) for name, titles in _NAMES.items() for title in titles for say in says]
            + [(name, f"SPDX-License-Identifier: {name}") for name in tags])


#: Identifier and text.  A licence may have several texts: the licence itself,
#: with or without its title, and the notices by which works refer to it.
LICENSE_TEXTS = [
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n" + _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("ISC", _ISC_GRANT + "\n" + _ISC_WARRANTY),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    # The telling lines of notices that are printed in several.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    *_whole_texts(),
    *_notices(),
]

#: Spellings that licence texts use for one another, and the one compared.
EQUIVALENT_SPELLINGS = [
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("https ", "http "),
    ("judgement", "judgment"),
    ("licence", "license"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("programme", "program"),
    ("recognise", "recognize"),
    ("sub license", "sublicense"),
    ("utilisation", "utilization"),
    ("whilst", "while"),
    ("wilful", "willful"),
]
