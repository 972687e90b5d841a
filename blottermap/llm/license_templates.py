"""Text templates for license detection, labelled with their SPDX identifiers."""

from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A license notice, or the full license text if ``title`` is set."""

    license: str
    text: str
    title: str | None = None


def read_license_text(license: str) -> str:
    return (files(__package__) / "license_texts" / f"{license}.txt").read_text(
        encoding="utf-8"
    )


# Common names for each license, and the short notice templates they appear in.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}
NOTICES = (
    "Licensed under {name}.",
    "Released under the {name}.",
    "This work is licensed under the {name}.",
    "This project is distributed under the terms of the {name}; see the LICENSE file for details.",
)

# Official wording published by the license stewards for file headers and license files.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CONDITION = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

# Titles of the licenses in the license_texts directory, as they appear in those files.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "The Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

TEMPLATES = (
    *(
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in NAMES
    ),
    *(
        LicenseTemplate(license, notice.format(name=name))
        for license, names in NAMES.items()
        for name in names
        for notice in NOTICES
    ),
    LicenseTemplate(
        "AGPL-3.0",
        GNU_HEADER.format(name="GNU Affero General Public License", version="3"),
    ),
    LicenseTemplate("Apache-2.0", APACHE_HEADER),
    LicenseTemplate("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_THIRD_CONDITION} {BSD_DISCLAIMER}"
    ),
    LicenseTemplate(
        "GPL-2.0", GNU_HEADER.format(name="GNU General Public License", version="2")
    ),
    LicenseTemplate(
        "GPL-3.0", GNU_HEADER.format(name="GNU General Public License", version="3")
    ),
    LicenseTemplate("ISC", ISC_GRANT),
    LicenseTemplate(
        "LGPL-2.1",
        GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    ),
    LicenseTemplate(
        "LGPL-3.0",
        GNU_HEADER.format(name="GNU Lesser General Public License", version="3"),
    ),
    LicenseTemplate("MIT", MIT_GRANT),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER),
    LicenseTemplate("Unlicense", UNLICENSE_GRANT),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved."),
    *(
        LicenseTemplate(license, read_license_text(license), title)
        for license, title in TITLES.items()
    ),
    # Version 3 of the LGPL only adds permissions to the GPL, so the two often share a file.
    LicenseTemplate(
        "LGPL-3.0",
        f"{read_license_text('LGPL-3.0')}\n{read_license_text('GPL-3.0')}",
        TITLES["LGPL-3.0"],
    ),
)
