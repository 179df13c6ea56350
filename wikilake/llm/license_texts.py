"""Built-in license texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Standard texts of short licenses and license headers.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

# Long licenses are stored as the prefix, size and SHA-256 of their canonical form, as computed by
# licenses.digest_licenses. These entries cover the full published texts.
_FULL_TEXT_DIGESTS = """
Apache-2.0 apachelicens 8264 cb33de1474e4bfe387cf86a0e7a3b106163bdef13e2b087a69a486d9b7ac6127
Artistic-1.0-Perl theartisticl 4832 e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0 creativecomm 5568 354d4895b0a10fdcc674d16001a7072ecdbfbd4b88fcd1aeff4926754a787537
GFDL-1.2 gnufreedocum 16242 3cbf7d6dc15acaf184657226345057aa644358965cc928751e33b40c7d522166
GFDL-1.3 gnufreedocum 18253 76fc6bdebdbe6825d89c8893b209937f28afa703791dab27be373d7a77e7be7b
GPL-1.0 gnugeneralpu 9676 e5467c18f4236efc61c6aeb5d99c53ace01972f9e7c663cb978e4aa625bfc4a4
GPL-2.0 gnugeneralpu 14117 9f12e0f38845245b56f2ec31ed1dc68548e0b3476016ab44a44f3587790a81bb
GPL-3.0 gnugeneralpu 27662 5fc6cbff800f1333801d3cba77c5de25fbb60dd698fd92b287f48fa454f0b287
LGPL-2.0 gnulibraryge 19894 c2d15c69d8f257738d5a7813c5ad9fc9fd32789d84f4b9e516e607e2995fc5ba
LGPL-2.1 gnulessergen 20780 6916e70679678a84a47f77fc6cd7b6b0122cd80e1d1ccf401c07f89a53d0d78a
LGPL-3.0 gnulessergen 5852 3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a
MPL-1.1 mozillapubli 18681 f3e3d33b0215376ec7a1449dabd45dea157bd235c6287d25a6fcab0f2573d914
MPL-2.0 mozillapubli 11927 1fa2789d2678410bc12de0a3ce894882d21a8ebc426e809b07a7ec23e0b55b85
"""
# These cover only the terms, excluding the title, URL and appendix, which often vary between copies.
_TERMS_DIGESTS = """
Apache-2.0 definitionsl 7291 0e7cfde5ecb7d08ed0404c0f4e6e4e9bcce0775e38ea834d59ff0e512edc628e
Artistic-1.0-Perl preamblethei 4808 dcdf4ccc920a4aab3a876ffc619bfbf63e2c94b6c5bc488fe6fa5e7622cbf9c6
CC0-1.0 statementofp 5139 6163825c2f6bd30831a71018c2c9f5c77e75fdd12b38a6110ed1fa2fc263f425
GFDL-1.2 preamblethep 15059 f75840901ce820cf559171400fc72d32bd9125903b12f114be60ef28e690932f
GFDL-1.3 preamblethep 17101 49602a7791d6909c10ec83a113c5b6843525559bc1dd1be15a04b4399c1e33dd
GPL-1.0 preamblethel 7547 6ba9eced0b65aef81c814afb60b321d6f5d70440a8605b140d5ce5affb9a27be
GPL-2.0 preamblethel 11749 fd6bc32612c6cc48df25c9b486327d70204864771967532ef6dc869d86171723
GPL-3.0 preambletheg 25506 043aab42e3422c449cdbc055b7b017fcc218f7cfcf683b7ac7b96bc6f9cf8095
LGPL-2.0 preamblethel 18065 13491bfed74caadbb8318de6abe88f187ffec8b77f8a4ca049c00af8f335cb13
LGPL-2.1 preamblethel 18916 92e9c2a4b00cafed0acfd961764267a189b12846d52e48be0edd80dc864d7654
LGPL-3.0 thisversiono 5707 25309f8683953c52b5f36844b635e4dd3b04356098bfb7b844433913c25bc1ab
MPL-1.1 definitions1 17459 ff6853677ba914d14a1f85beee35bdcbd53e28259609225da5b51b033ca9b01b
MPL-2.0 definitions1 11351 6cdfd1ea430844daf6d90ffce69261eae1ff482691d6a05d456ff34ee2cfd4cb
"""

# Sentence fragments and license names used to generate one-sentence notices.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Text is",
    "Content is",
)
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")
_UNVERSIONED_LICENSES = (
    "MIT",
    "ISC",
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Unlicense",
)
_VERSIONED_LICENSES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
}


def iter_standard_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each built-in license text, header and notice."""
    bodies = {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(endorsement=""),
        "BSD-3-Clause": _BSD.format(endorsement=_BSD_ENDORSEMENT),
    }
    for spdx_id, body in bodies.items():
        for title in ("", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})"):
            yield spdx_id, title + body
    yield "Apache-2.0", _APACHE_HEADER
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for spdx_id, aliases in _iter_license_names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, aliases):
            yield spdx_id, " ".join(filter(None, parts)) + "."


def iter_standard_digests() -> Iterator[tuple[str, bytes, bytes, int]]:
    """Yield ``(spdx_id, digest, prefix, size)`` for long licenses, whose texts are not bundled."""
    for entry in filter(None, (_FULL_TEXT_DIGESTS + _TERMS_DIGESTS).splitlines()):
        spdx_id, prefix, size, digest = entry.split()
        yield spdx_id, bytes.fromhex(digest), prefix.encode(), int(size)


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for spdx_id in _UNVERSIONED_LICENSES:
        yield spdx_id, [spdx_id, f"{spdx_id} License"]
    for family, (name, versions) in _VERSIONED_LICENSES.items():
        for version in versions:
            aliases = [f"{family} {version}", f"{name} {version}"]
            if family.startswith("CC"):
                aliases += [
                    f"{name} {version} License",
                    f"{name} {version} International License",
                ]
            else:
                aliases += [f"{family} version {version}", f"{name}, version {version}"]
            yield f"{family}-{version}", aliases
