"""Reference license notices, using the standard wording recommended by each license's steward."""

from typing import NamedTuple


class Notice(NamedTuple):
    """An SPDX license identifier and one sentence or paragraph that declares the license."""

    license: str
    text: str


# GNU license abbreviation -> (full name, versions).
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}

# Creative Commons license abbreviation -> full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifier -> short declarations and distinctive sentences from the full license text.
_OTHER_LICENSES = {
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
}


def common_notices() -> list[Notice]:
    """Return notices for common software and content licenses, including an SPDX tag for each."""
    texts_by_license = dict(_OTHER_LICENSES)
    for abbreviation, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            texts_by_license[f"{abbreviation}-{float(version)}"] = (
                f"{name}, version {version}",
                f"{name} as published by the Free Software Foundation, either version {version} of the License",
            )
    for abbreviation, name in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            texts_by_license[f"CC-{abbreviation}-{version}"] = (
                f"CC {abbreviation} {version}",
                f"Creative Commons {name} {version}",
                f"creativecommons.org/licenses/{abbreviation}/{version}",
            )
    spdx_tags = [
        Notice(name, f"SPDX-License-Identifier: {name}") for name in texts_by_license
    ]
    return [
        Notice(name, text) for name, texts in texts_by_license.items() for text in texts
    ] + spdx_tags
