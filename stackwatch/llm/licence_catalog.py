"""Catalog of known licence texts and notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from stackwatch.sources.tables import create_small_dataframe

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "share_alike", "restricted", "proprietary")

# Full texts of short licences and standard headers of long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

# Fingerprints of long licences, with and without their "how to apply" appendix, and of the original BSD wording.
# Each entry has the licence and category, then the first four words, word count and MD5 of the canonical text.
_FULL_TEXTS = (
    (
        "Apache-2.0",
        "permissive",
        "apache license version 2",
        1473,
        "8102bc32769919653314b12cc57739e8",
    ),
    (
        "Apache-2.0",
        "permissive",
        "apache license version 2",
        1316,
        "b380250cd85565207b71045217b8950d",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "redistribution and use in",
        195,
        "f6d25da95b1cc1b241f45c746ea5e9bc",
    ),
    (
        "Artistic-1.0-Perl",
        "share_alike",
        "artistic license preamble intent",
        873,
        "39487a6b077d8f1c7726935a9eb1b30e",
    ),
    (
        "CC0-1.0",
        "public_domain",
        "creative commons legal code",
        994,
        "584ed7f4dc32f91d7ed6174133dcad40",
    ),
    (
        "GFDL-1.2",
        "share_alike",
        "gnu free documentation license",
        2951,
        "f4f085298a5e0031141e1feb796b1f0c",
    ),
    (
        "GFDL-1.3",
        "share_alike",
        "gnu free documentation license",
        3330,
        "dcaa5843f6b9a6a5c9df62ab1ee0e08d",
    ),
    (
        "GPL-1.0",
        "share_alike",
        "gnu general public license",
        1874,
        "dc2a979e7e2eb4b59674499efae2b3a2",
    ),
    (
        "GPL-1.0",
        "share_alike",
        "gnu general public license",
        1483,
        "8ccae35feddeb269f4f02fba186b5afd",
    ),
    (
        "GPL-2.0",
        "share_alike",
        "gnu general public license",
        2706,
        "dd844a1b37918faacaca42c163e748f1",
    ),
    (
        "GPL-2.0",
        "share_alike",
        "gnu general public license",
        2274,
        "ddbfe2508c3f2a989ae01df7d0561093",
    ),
    (
        "GPL-3.0",
        "share_alike",
        "gnu general public license",
        5123,
        "5214e7243271ec4c0b6fc6cd08dee99f",
    ),
    (
        "GPL-3.0",
        "share_alike",
        "gnu general public license",
        4717,
        "2033d843571446d2cbf9ff4188a173ee",
    ),
    (
        "LGPL-2.0",
        "share_alike",
        "gnu library general public",
        3746,
        "c0f0762568d0d5a5c3cca45869818578",
    ),
    (
        "LGPL-2.0",
        "share_alike",
        "gnu library general public",
        3443,
        "5255f92975baa485c79cc18a0c418501",
    ),
    (
        "LGPL-2.1",
        "share_alike",
        "gnu lesser general public",
        3904,
        "04ddab9705670664d2112bcb2cd1c1fe",
    ),
    (
        "LGPL-2.1",
        "share_alike",
        "gnu lesser general public",
        3600,
        "e75413f0943da654633a9c50f3ed5193",
    ),
    (
        "LGPL-3.0",
        "share_alike",
        "gnu lesser general public",
        1057,
        "155b3c5e924ca9f00c7092b459ab7906",
    ),
    (
        "MPL-1.1",
        "share_alike",
        "mozilla public license version",
        3455,
        "2a49740dfc35fc9b868424c3eb759439",
    ),
    (
        "MPL-2.0",
        "share_alike",
        "mozilla public license version",
        2225,
        "a4c06674ca8e64f4775239ec0b509f88",
    ),
)

# Licence families as (short name, full name, versions).
_GNU_LICENCES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "share_alike",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Fragments used to generate one-line notices.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def _iter_licences() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield ``(identifier, category, names, texts)`` for each licence."""
    yield "MIT", "permissive", ["MIT License", "MIT License (MIT)"], [_MIT]
    yield "ISC", "permissive", ["ISC License"], [_ISC.format(condition=_ISC_CONDITION)]
    yield "0BSD", "permissive", ["BSD Zero Clause License"], [_ISC.format(condition="")]
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], [
        _BSD.format(third_clause="")
    ]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], [
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
    ]
    apache_names = [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "Apache-2.0", "permissive", apache_names, [_APACHE_HEADER]
    yield "MPL-2.0", "share_alike", [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ], [_MPL_HEADER]
    yield "Unlicense", "public_domain", [], [_UNLICENSE_OPENING]
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], []
    yield "LicenseRef-All-Rights-Reserved", "proprietary", [], ["All rights reserved."]
    for short_name, title, versions in _GNU_LICENCES:
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{title}, version {short_version}",
                f"{title} v{version}",
                f"{short_name}v{short_version}",
                f"{short_name} v{short_version}",
            ]
            headers = [
                _GNU_HEADER.format(work=work, title=title, version=short_version)
                for work in ("program", "library")
            ]
            yield f"{short_name}-{version}", "share_alike", names, headers
    for short_name, category in _CC_CATEGORIES.items():
        title = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in short_name.split("-")
        )
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            names = [
                f"{title} {version}{suffix}"
                for suffix in ("", f" {scope}", f" {scope} License")
            ]
            yield f"CC-{short_name}-{version}", category, [
                f"CC {short_name} {version}",
                *names,
            ], []


def build_licence_catalog(spark: SparkSession) -> DataFrame:
    """Return ``licence``, ``category`` and ``text`` for titles, titled and untitled full texts, and one-line notices."""
    notice_prefixes = [
        *map(" ".join, product(_NOTICE_SUBJECTS, _NOTICE_VERBS)),
        "License:",
        "SPDX-License-Identifier:",
    ]
    rows = [
        {"licence": licence, "category": category, "text": "\n".join(parts)}
        for licence, category, names, texts in _iter_licences()
        for parts in (
            *product(notice_prefixes, [licence, *names]),
            *product(["", *names], ["", *texts]),
        )
    ]
    return create_small_dataframe(
        spark, rows, "licence string, category string, text string"
    )


def build_digest_catalog(spark: SparkSession) -> DataFrame:
    """Return ``licence``, ``category``, ``head``, ``n_words`` and ``digest`` for texts that are too long to embed."""
    rows = [
        dict(zip(("licence", "category", "head", "n_words", "digest"), entry))
        for entry in _FULL_TEXTS
    ]
    return create_small_dataframe(
        spark,
        rows,
        "licence string, category string, head string, n_words int, digest string",
    )
