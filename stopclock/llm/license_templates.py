"""Templates for the license scanner: full texts of common public licenses, their opening paragraphs, and notices."""

from dataclasses import dataclass
from importlib.resources import files
from string import punctuation


@dataclass(frozen=True)
class Template:
    """One text variant of a license, identified by its SPDX ID.

    A match must contain either the exact ``required`` phrase or, if set, the ``title``.
    """

    license: str
    text: str
    required: str = ""
    title: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_UNLICENSE_REMAINDER = """In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public
at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to
https://unlicense.org/"""

# Maps each license in ``license_texts`` to a phrase that distinguishes it from licenses with mostly the same text.
_LONG_TEXTS = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC-BY-3.0": "formats Subject to Section 8(f) all rights not expressly granted by Licensor are hereby reserved. 4",
    "CC-BY-SA-3.0": "in the title of this License: Attribution, ShareAlike",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International Public License",
    "CC0-1.0": "associating CC0 with a Work",
    "GPL-2.0": "This General Public License applies to most of the Free Software Foundation's software",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "LGPL-2.1": "This license, the Lesser General Public License, applies to",
    "LGPL-3.0": "refers to version 3 of the GNU Lesser General Public License",
    "MPL-2.0": "Mozilla Foundation is the license steward",
}
# Number of leading words used as the title. Each full text states its name and version within them.
_TITLE_WORDS = 7
# Short name, full name and versions of the GNU licenses.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Creative Commons license conditions, their combinations and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")
# Names that notices use for the remaining licenses.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("the Unlicense",),
}
# Phrases that introduce a license notice.
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)


def standard_templates() -> list[Template]:
    """Build the default templates: inline texts, full texts, SPDX tags and every grant phrase/license name pair."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
        Template(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
            "endorse or promote",
        ),
        Template("Apache-2.0", _APACHE),
        Template("MPL-2.0", _MOZILLA),
        Template("Unlicense", _UNLICENSE),
        Template(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved",
            "All rights reserved",
        ),
        Template("MIT", f"{_MIT} {_MIT_DISCLAIMER}", "permission notice"),
        Template("ISC", f"{_ISC} {_ISC_DISCLAIMER}", "permission notice"),
        Template(
            "BSD-2-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}", "in binary form"
        ),
        Template(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
            "endorse or promote",
        ),
        Template("Unlicense", f"{_UNLICENSE} {_UNLICENSE_REMAINDER}"),
    ]
    for spdx_id, required_phrase in _LONG_TEXTS.items():
        text = (
            files("stopclock.llm")
            .joinpath("license_texts", f"{spdx_id}.txt")
            .read_text(encoding="utf-8")
        )
        title = " ".join(text.split()[:_TITLE_WORDS])
        templates.append(
            Template(spdx_id, text.strip().rstrip(punctuation), required_phrase, title)
        )
    aliases_by_id = dict(_LICENSE_NAMES)
    for short_name, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{short_name}-{float(version)}"
            aliases_by_id[spdx_id] = (
                f"the {name}, version {version}",
                f"the {name} v{version}",
                f"the GNU {short_name} v{version}",
            )
            required_phrase = f"{name} as published by the Free Software Foundation, either version {version} of"
            templates.append(
                Template(
                    spdx_id, _GNU.format(name=name, version=version), required_phrase
                )
            )
    for conditions in _CC_LICENSES:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in conditions.split("-")
        )
        for version in _CC_VERSIONS:
            long_names = (
                f"{article} Creative Commons {full_name} {version}"
                for article in ("a", "the")
            )
            aliases_by_id[f"CC-{conditions}-{version}"] = (
                f"CC {conditions} {version}",
                *long_names,
            )
    for spdx_id, aliases in aliases_by_id.items():
        templates.append(
            Template(
                spdx_id, f"SPDX-License-Identifier: {spdx_id}", f"Identifier: {spdx_id}"
            )
        )
        templates.extend(
            Template(spdx_id, f"{grant} {name}", name)
            for grant in _GRANT_PHRASES
            for name in aliases
        )
    return templates
