"""Texts that name a licence: full licence texts, file notices and one-line references.

The full texts are the files of ``licenses``, named by licence and without the
copyright lines that differ from work to work.
"""

from __future__ import annotations

from importlib.resources import files

#: The names that one-line references use.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "EUPL-1.2": ["European Union Public Licence, version 1.2"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: (licence, name, version) of the notices that the GNU licences ask for.
GNU_NOTICES = [
    ("AGPL-3.0", "Affero General", "version 3"), ("GPL-1.0", "General", "version 1"), ("GPL-2.0", "General", "version 2"), ("GPL-3.0", "General", "version 3"),
    ("LGPL-2.0", "Library General", "version 2"), ("LGPL-2.1", "Lesser General", "version 2.1"), ("LGPL-3.0", "Lesser General", "version 3"),
]
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by the "
    "Free Software Foundation, either {1} of the License, or (at your option) any later version. This program is distributed in the hope that it "
    "will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
    "GNU {0} Public License for more details."
)
NOTICES = {
    "Apache-2.0": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
        "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    ],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}


def standard_templates() -> dict[str, list[str]]:
    """Every licence with the texts that name it."""
    found: dict[str, list[str]] = {}
    for text in sorted(files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        found.setdefault(text.name.removesuffix(".txt"), []).append(text.read_text(encoding="utf-8"))
    for name, texts in NOTICES.items():
        found.setdefault(name, []).extend(texts)
    for name, kind, version in GNU_NOTICES:
        # The same words up to the version's name stand alone in short headers.
        notice = GNU_NOTICE.format(kind, version)
        found.setdefault(name, []).extend([notice, notice[notice.index("it under") : notice.index(" of the License, or")]])
    for name, titles in NAMES.items():
        found.setdefault(name, []).extend(f"{verb} under the {title}" for title in titles for verb in ("Licensed", "Released"))
    for kind, title in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            found[f"CC-{kind}-{version}"] = [
                f"Licensed under CC {kind} {version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License",
                f"bound by the terms and conditions of this Creative Commons {title} {version} {scope} Public License",
            ]
    for name in found:
        endings = ("-only", "-or-later") if "GPL" in name else ("",)
        found[name].extend(f"SPDX-License-Identifier: {name}{ending}" for ending in endings)
    for version in ("1", "2", "3"):
        found[f"GPL-{version}.0"].append(f"This work is licensed under the GNU General Public License, version {version}")
    return found
