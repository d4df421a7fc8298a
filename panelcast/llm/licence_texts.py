"""Known licence texts by SPDX identifier: full short licences, standard headers and notices."""

from collections.abc import Iterator

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software"""
_MIT_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_AUTHOR_ENDORSEMENT = """
3. The name of the author may not be used to endorse or promote products derived from this software
without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.
You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

_GNU_NAMES = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_ELEMENT_NAMES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Full text of each short licence, or the standard header of a long one.
LICENCE_BODIES = {
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + _MIT_DISCLAIMER,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Zlib": _ZLIB,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MPL_HEADER,
    **{
        f"{key}-3.0-or-later": _GNU_HEADER.format(name=name)
        for key, name in _GNU_NAMES.items()
    },
}

# Older wordings that share the same SPDX identifier.
LEGACY_LICENCE_BODIES = {
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_AUTHOR_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": LICENCE_BODIES["ISC"].replace("and/or distribute", "and distribute"),
}

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Notices are subject + verb + connector + name, e.g. "This work is licensed under CC BY 4.0".
_NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("file", "project", "software", "work")),
)
_NOTICE_VERBS = ("available", "distributed", "licensed", "published", "released")
_NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")


def _names() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, name) for each licence name used in titles and notices."""
    yield from {
        "MIT": "MIT License",
        "MIT-0": "MIT No Attribution",
        "BSD-2-Clause": "BSD 2-Clause License",
        "BSD-3-Clause": "BSD 3-Clause License",
        "ISC": "ISC License",
        "0BSD": "BSD Zero Clause License",
        "Zlib": "zlib License",
        "Unlicense": "Unlicense",
        "CC0-1.0": "CC0 1.0",
    }.items()
    for licence, name in (
        ("Apache-2.0", "Apache License"),
        ("MPL-2.0", "Mozilla Public License"),
    ):
        yield from (
            (licence, f"{name} {version}") for version in ("2.0", "Version 2.0")
        )
    for key, version in _GNU_VERSIONS:
        for number in {version, version.removesuffix(".0")}:
            for name in (
                f"{_GNU_NAMES[key]} version {number}",
                f"{_GNU_NAMES[key]} v{number}",
            ):
                yield f"{key}-{version}-only", name
                yield f"{key}-{version}-or-later", f"{name} or later"
    for variant in _CC_VARIANTS:
        elements = "-".join(
            _CC_ELEMENT_NAMES[element] for element in variant.split("-")
        )
        yield f"CC-{variant}-4.0", f"CC {variant} 4.0"
        yield f"CC-{variant}-4.0", f"Creative Commons {elements} 4.0 International License"


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield every (licence, text) pair in the built-in catalogue."""
    bodies = [*LICENCE_BODIES.items(), *LEGACY_LICENCE_BODIES.items()]
    yield from bodies
    yield "MIT", f"The MIT License (MIT){LICENCE_BODIES['MIT']}"
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    for licence, name in _names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from (
            (licence, name + body)
            for body_licence, body in bodies
            if body_licence == licence
        )
        for subject in _NOTICE_SUBJECTS:
            for verb in _NOTICE_VERBS:
                yield from (
                    (licence, f"{subject} {verb} {connector} {name}")
                    for connector in _NOTICE_CONNECTORS
                )
