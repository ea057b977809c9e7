"""Default license definitions for scanning: standard texts or their digests, and common one-line notices."""

from itertools import product
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = PERMISSIVE, COPYLEFT, NON_COMMERCIAL, RESERVED = (
    "permissive",
    "copyleft",
    "non-commercial",
    "reserved",
)


class Digest(NamedTuple):
    """Fingerprint of a normalized license text: its first eight bytes, length and SHA-256 hash."""

    opening: bytes
    length: int
    digest: str


class License(NamedTuple):
    """A license identified by SPDX id, with its common ``names``, short ``texts`` and ``digests`` of long texts."""

    id: str
    terms: str
    names: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    digests: tuple[Digest, ...] = ()

    def wordings(self) -> list[str]:
        """Return each text with and without a title, plus every short notice that names the license."""
        subjects = (
            "",
            *(
                f"This {noun} is"
                for noun in ("work", "project", "software", "file", "document")
            ),
        )
        verbs = ("licensed under", "released under", "distributed under")
        notices = product(subjects, verbs, ("", "the", "a"), self.names)
        titled_texts = product(
            ("", *self.names, *(f"The {name} ({self.id})" for name in self.names)),
            self.texts,
        )
        return [
            *map("\n".join, titled_texts),
            *map(" ".join, notices),
            f"SPDX-License-Identifier: {self.id}",
        ]


# Standard texts of short licenses and standard headers of long licenses.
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
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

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
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Output of ``licenses.hash_license_texts`` for the published full texts of long licenses. A second digest, if any,
# covers the text through "END OF TERMS AND CONDITIONS", since the appendix is often filled in or omitted.
_FULL_TEXTS = {
    "Apache-2.0": (
        Digest(
            b"apacheli",
            8114,
            "cefad479e7bcd0d46633681e5d8467375640bdb9940ef8a65a87c4e198e0057a",
        ),
        Digest(
            b"apacheli",
            7282,
            "6e0a24dae4a3220275affb8ef5ba8dffa0bacc05769f29be9c41804a9d73f102",
        ),
    ),
    "CC0-1.0": (
        Digest(
            b"creative",
            5433,
            "765b1947363180ca55c52c6e6854a14cb8ae4ebe0ff9ef125f7ecd6b5dd6e002",
        ),
    ),
    "GFDL-1.2": (
        Digest(
            b"gnufreed",
            15804,
            "4c7d14b07cddef5e1d5ea95195dfcbefc5892ab18a9fc6a1fc056174051051b8",
        ),
    ),
    "GFDL-1.3": (
        Digest(
            b"gnufreed",
            17778,
            "d968c5dd71d5fea813c2d5fe5780eeb8e431261a4e67b047aafa389eac2138dc",
        ),
    ),
    "GPL-2.0": (
        Digest(
            b"gnugener",
            13813,
            "0d6502d8ed62cc43777b6574bf2e4cb41352a82ee5a766e5630057f1bd24d15e",
        ),
        Digest(
            b"gnugener",
            11701,
            "4427ab0696aad4ebbba57b0ff34d0046fdb8aaaa80407928d930e0ac31db2537",
        ),
    ),
    "GPL-3.0": (
        Digest(
            b"gnugener",
            27211,
            "16a8794b70615b3997044f963712f60af09cbb1a16ce4a147d69c6aa950a85c9",
        ),
        Digest(
            b"gnugener",
            25263,
            "5b94b54114db25d99cf1be497e074443a7406a9da40eac36a7a56c4175da441e",
        ),
    ),
    "LGPL-2.1": (
        Digest(
            b"gnulesse",
            20334,
            "18b920bdd09dee3b439ae635e574d7c0966d6de4ac26b5a91a705ea422e496c2",
        ),
        Digest(
            b"gnulesse",
            18853,
            "4f5a4b928effd209a145f787ca72f43e2a4b47c6b1bccfd6415aa6b8cd0fe1a6",
        ),
    ),
    "LGPL-3.0": (
        Digest(
            b"gnulesse",
            5575,
            "c061ef39a786583664bc483858bdc9a3f13519c991eedf30c963e909f7b226be",
        ),
    ),
    "MPL-1.1": (
        Digest(
            b"mozillap",
            18164,
            "d4e4962749309a3b0d446fcc78d322c48d5abc87f404f3e03438820b7da43484",
        ),
    ),
    "MPL-2.0": (
        Digest(
            b"mozillap",
            11665,
            "4a5f9494b409009b2b35dcb104baee225bb3544d516f4be2a3ab0917f4fa1a05",
        ),
    ),
}


def _make_long_license(
    spdx_id: str, terms: str, names: tuple[str, ...], *headers: str
) -> License:
    return License(spdx_id, terms, names, headers, _FULL_TEXTS[spdx_id])


def _make_gpl_license(version: int) -> License:
    names = (
        f"GNU General Public License, version {version}",
        f"GNU GPL v{version}",
        f"GPL-{version}.0",
    )
    return _make_long_license(
        f"GPL-{version}.0", COPYLEFT, names, _GPL_HEADER.format(version=version)
    )


def _make_cc_license(code: str, full_name: str, terms: str) -> License:
    names = (
        f"CC {code} 4.0",
        f"Creative Commons {full_name} 4.0 International License",
    )
    return License(f"CC-{code}-4.0", terms, names)


KNOWN_LICENSES = (
    License("MIT", PERMISSIVE, ("MIT License",), (_MIT,)),
    License("ISC", PERMISSIVE, ("ISC License",), (_ISC,)),
    License(
        "BSD-2-Clause",
        PERMISSIVE,
        ("BSD 2-Clause License",),
        (_BSD.format(third_clause=""),),
    ),
    License(
        "BSD-3-Clause",
        PERMISSIVE,
        ("BSD 3-Clause License",),
        (_BSD.format(third_clause=_BSD_THIRD_CLAUSE),),
    ),
    _make_long_license(
        "Apache-2.0",
        PERMISSIVE,
        ("Apache License, Version 2.0", "Apache 2.0 License"),
        _APACHE_HEADER,
    ),
    _make_long_license("CC0-1.0", PERMISSIVE, ("CC0 1.0", "CC0 1.0 Universal")),
    _make_cc_license("BY", "Attribution", PERMISSIVE),
    _make_cc_license("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    _make_long_license("MPL-1.1", COPYLEFT, ("Mozilla Public License, Version 1.1",)),
    _make_long_license(
        "MPL-2.0", COPYLEFT, ("Mozilla Public License, Version 2.0",), _MPL_HEADER
    ),
    _make_long_license(
        "LGPL-2.1",
        COPYLEFT,
        ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1"),
    ),
    _make_long_license(
        "LGPL-3.0",
        COPYLEFT,
        ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"),
    ),
    _make_long_license(
        "GFDL-1.2", COPYLEFT, ("GNU Free Documentation License, Version 1.2",)
    ),
    _make_long_license(
        "GFDL-1.3", COPYLEFT, ("GNU Free Documentation License, Version 1.3",)
    ),
    _make_gpl_license(2),
    _make_gpl_license(3),
    _make_cc_license("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    _make_cc_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL
    ),
    _make_cc_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NON_COMMERCIAL
    ),
    License(
        "LicenseRef-All-Rights-Reserved", RESERVED, texts=("All rights reserved.",)
    ),
)

# Maps equivalent words in license texts to their canonical spelling. "and" and "version" are
# dropped, since they may be written as punctuation or omitted.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "and": "",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "sublicenced": "sublicensed",
    "sublicences": "sublicenses",
    "v": "",
    "version": "",
    "whilst": "while",
    "wilful": "willful",
}
