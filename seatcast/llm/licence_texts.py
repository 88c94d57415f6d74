"""Default templates for licence detection: licence names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text that matches when at least ``min_coverage`` of its words are found in order."""

    label: str
    text: str
    min_coverage: float = 1.0


# Common licence names and SPDX identifiers. A name must match in full.
_LICENCE_NAMES = {
    "mit": ("MIT License", "MIT Licence", "SPDX-License-Identifier: MIT"),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache",
    ),
    "gpl": ("General Public License", "GNU GPL", "SPDX-License-Identifier: GPL"),
    "lgpl": (
        "Lesser General Public License",
        "GNU LGPL",
        "SPDX-License-Identifier: LGPL",
    ),
    "agpl": (
        "Affero General Public License",
        "GNU AGPL",
        "SPDX-License-Identifier: AGPL",
    ),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause"),
    "isc": ("ISC License", "SPDX-License-Identifier: ISC"),
    "mpl": ("Mozilla Public License", "SPDX-License-Identifier: MPL"),
    "epl": ("Eclipse Public License", "SPDX-License-Identifier: EPL"),
    "unlicense": ("The Unlicense", "SPDX-License-Identifier: Unlicense"),
    "cc0": ("CC0 1.0", "creativecommons.org/publicdomain/zero"),
}

# Creative Commons conditions, and the combinations and versions in use.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_COMBINATIONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _creative_commons_names(code: str) -> list[str]:
    full_name = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
    aliases = (f"CC {code}", f"creativecommons.org/licenses/{code}")
    return [
        f"Creative Commons {full_name}",
        *(f"{name} {v}" for name in aliases for v in _CC_VERSIONS),
    ]


def _gnu_notice(name: str) -> str:
    return f"""This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU {name} as published by the Free Software Foundation, either version 3 of
        the License, or (at your option) any later version. This program is distributed in the hope
        that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""


# The standard file header notice for each licence.
_NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "gpl": _gnu_notice("General Public License"),
    "lgpl": _gnu_notice("Lesser General Public License"),
    "agpl": _gnu_notice("Affero General Public License"),
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
}
_NOTICE_MIN_COVERAGE = 0.5

TEMPLATES = (
    *(
        Template(label, name)
        for label, names in _LICENCE_NAMES.items()
        for name in names
    ),
    *(
        Template(f"cc-{code}", name)
        for code in _CC_COMBINATIONS
        for name in _creative_commons_names(code)
    ),
    *(
        Template(label, notice, _NOTICE_MIN_COVERAGE)
        for label, notice in _NOTICES.items()
    ),
)
