"""Reference texts of short public licences and standard notices for longer ones, keyed by SPDX identifier.

To recognise more, such as the full texts of the long licences, pass a larger table to ``scan_licenses``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from marketsignals.sources.tables import small_table

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_GPL_3_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GPL_3_HEADER.replace("version 3", "version 2"),
    "GPL-3.0": _GPL_3_HEADER,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Zlib": _ZLIB,
}

# Unversioned licences: (identifier, category, full name).
_UNVERSIONED = (
    ("0BSD", "permissive", "BSD Zero Clause License"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("ISC", "permissive", "ISC License"),
    ("MIT", "permissive", "MIT License"),
    ("Unlicense", "public_domain", "Unlicense"),
    ("Zlib", "permissive", "zlib License"),
)

# Versioned licences: (identifier prefix, category, full name, major versions).
_VERSIONED = (
    ("AGPL", "copyleft", "GNU Affero General Public License", (3,)),
    ("Apache", "permissive", "Apache License", (2,)),
    ("CC0", "public_domain", "Creative Commons Zero", (1,)),
    ("CC-BY", "permissive", "Creative Commons Attribution", (3, 4)),
    ("CC-BY-NC", "restricted", "Creative Commons Attribution-NonCommercial", (3, 4)),
    (
        "CC-BY-NC-ND",
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        (3, 4),
    ),
    (
        "CC-BY-NC-SA",
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        (3, 4),
    ),
    ("CC-BY-ND", "restricted", "Creative Commons Attribution-NoDerivatives", (3, 4)),
    ("CC-BY-SA", "copyleft", "Creative Commons Attribution-ShareAlike", (3, 4)),
    ("GPL", "copyleft", "GNU General Public License", (2, 3)),
    ("LGPL", "copyleft", "GNU Lesser General Public License", (3,)),
    ("MPL", "copyleft", "Mozilla Public License", (2,)),
)

# Phrase variants that precede the licence name in a one-sentence notice.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is"),
    ("licensed", "released", "distributed"),
    ("under", "under the", "under the terms of the"),
)


def _named_licenses() -> Iterator[tuple[str, str, list[str]]]:
    for license_id, category, name in _UNVERSIONED:
        yield license_id, category, [name, license_id]
    for family, category, name, versions in _VERSIONED:
        for major in versions:
            suffixes = (
                f"version {major}.0",
                f"version {major}",
                f"v{major}.0",
                f"v{major}",
                f"{major}.0",
            )
            names = [
                *(f"{name} {suffix}" for suffix in suffixes),
                f"{family} {major}.0",
                f"{family} v{major}",
            ]
            yield f"{family}-{major}.0", category, [
                *names,
                f"{name} {major}.0 International License",
            ]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per known licence text or notice: ``license_id``, ``category`` and ``text``."""
    rows = [("LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved.")]
    for license_id, category, names in _named_licenses():
        texts = [
            f"SPDX-License-Identifier: {license_id}",
            *map(" ".join, product(*_NOTICE_PARTS, names)),
        ]
        if license_id in LICENSE_TEXTS:
            titles = ("", names[0], f"The {names[0]}", f"The {names[0]} ({license_id})")
            texts += [title + LICENSE_TEXTS[license_id] for title in titles]
        rows += [(license_id, category, text) for text in texts]
    return small_table(spark, rows, "license_id string, category string, text string")
