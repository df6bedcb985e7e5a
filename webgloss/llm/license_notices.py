"""Common licence notice texts, paired with their SPDX identifiers."""

from __future__ import annotations

# Each licence's recommended notice, or a distinctive excerpt from its text.
_STANDARD_NOTICES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    ),
    (
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    (
        "BSD-3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met
        ... may be used to endorse or promote products derived from this software without specific
        prior written permission""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("MIT", "under the MIT License"),
    ("MIT", "terms of the MIT License"),
]

# GNU licence names and the versions in common use.
_GNU_LICENSES = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
    "GFDL": ("Free Documentation License", ("1.2", "1.3")),
}

# Creative Commons licence elements, their combinations, and the versions in common use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def _gnu_notices() -> list[tuple[str, str]]:
    return [
        (f"{code}-{float(version)}", notice)
        for code, (name, versions) in _GNU_LICENSES.items()
        for version in versions
        for notice in (
            f"the GNU {name}, version {version}",
            f"GNU {name} as published by the Free Software Foundation, either version {version}",
        )
    ]


def _creative_commons_notices() -> list[tuple[str, str]]:
    return [
        (f"CC-{kind}-{version}", f"{name} {version}")
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
        for name in (
            f"CC {kind}",
            "Commons " + "-".join(map(_CC_ELEMENTS.get, kind.split("-"))),
        )
    ]


NOTICES = (*_STANDARD_NOTICES, *_gnu_notices(), *_creative_commons_notices())
