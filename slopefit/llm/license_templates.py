"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Names used for each licence in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPL v2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# Creative Commons licence codes and the full names of their elements.
_CREATIVE_COMMONS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# Common one-line notices.
_NOTICES = [
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "This software is distributed under the terms of {}.",
]

# Name, version and publication date of each GNU licence, for the shared title and header formats.
_GNU = {
    "AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"),
    "GPL-2.0": ("General Public License", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007"),
}
_GNU_FORMS = [
    "GNU {0} Version {1}, {2}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} as published by the Free Software Foundation, either version {1} of the License, "
    "or (at your option) any later version.",
]

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. "
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express '
    "or implied warranties, including, but not limited to, the implied warranties of "
    "merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, "
    "exemplary, or consequential damages (including, but not limited to, procurement of substitute "
    "goods or services; loss of use, data, or profits; or business interruption) however caused "
    "and on any theory of liability, whether in contract, strict liability, or tort (including "
    "negligence or otherwise) arising in any way out of the use of this software, even if advised "
    "of the possibility of such damage."
)

# Titles, standard headers and grant clauses quoted from the licence texts.
_TEXTS = [
    Template(
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", _BSD_GRANT + _BSD_DISCLAIMER),
    Template("BSD-3-Clause", _BSD_GRANT + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]


def default_templates() -> list[Template]:
    """Return templates for the notices, SPDX tags, headers and texts of twenty common licences."""
    names = dict(_LICENSE_NAMES)
    for code in _CREATIVE_COMMONS:
        expanded_code = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        full_name = f"a Creative Commons {expanded_code} 4.0 International License"
        names[f"CC-{code}-4.0"] = [f"CC {code} 4.0", full_name]
    templates = list(_TEXTS)
    for license_id, aliases in names.items():
        texts = [notice.format(name) for name in aliases for notice in _NOTICES]
        tag = f"SPDX-License-Identifier: {license_id}"
        texts.append(tag)
        if license_id in _GNU:
            texts += [fmt.format(*_GNU[license_id]) for fmt in _GNU_FORMS]
            texts += [f"{tag}-only", f"{tag}-or-later"]
        templates += [Template(license_id, text) for text in texts]
    return templates
