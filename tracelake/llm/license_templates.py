"""Licence family templates: common names and excerpts from published licence texts and standard notices."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A group of licences with similar reuse conditions. Each name and passage is a template for matching."""

    name: str
    names: Sequence[str]
    passages: Sequence[str] = ()


def _make_gnu_notice(title: str) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation"
    )


def _make_creative_commons_family(code: str, *titles: str) -> LicenseFamily:
    return LicenseFamily(
        f"CC-{code}", [f"CC {code}", *[f"Creative Commons {title}" for title in titles]]
    )


FAMILIES = (
    LicenseFamily(
        "MIT",
        ["MIT License", "MIT", "Expat License"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software",
        ],
    ),
    LicenseFamily(
        "Apache",
        ["Apache License", "Apache Software License", "Apache-2.0"],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
            "except in compliance with the License",
            "Unless required by applicable law or agreed to in writing, software distributed under the "
            'License is distributed on an "AS IS" BASIS',
        ],
    ),
    LicenseFamily(
        "BSD",
        ["BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer",
        ],
    ),
    LicenseFamily(
        "ISC",
        ["ISC License", "ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"
        ],
    ),
    LicenseFamily(
        "MPL",
        ["Mozilla Public License", "MPL"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
        ],
    ),
    LicenseFamily(
        "GPL",
        ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
        [_make_gnu_notice("General Public License")],
    ),
    LicenseFamily(
        "LGPL",
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
            "LGPLv3",
        ],
        [_make_gnu_notice("Lesser General Public License")],
    ),
    LicenseFamily(
        "AGPL",
        ["GNU Affero General Public License", "AGPL", "AGPLv3"],
        [_make_gnu_notice("Affero General Public License")],
    ),
    _make_creative_commons_family("BY", "Attribution"),
    _make_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    _make_creative_commons_family(
        "BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    LicenseFamily(
        "CC-BY-NC",
        [
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ],
    ),
    LicenseFamily(
        "public-domain",
        ["CC0", "Creative Commons Zero", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain",
            "Dedicated to the public domain",
            "This work is in the public domain",
        ],
    ),
    LicenseFamily(
        "proprietary",
        [],
        [
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without the prior written permission",
        ],
    ),
)

# Sentence templates that grant a licence by name, and suffixes that may follow the name.
GRANT_TEMPLATES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under a {}",
    "This project is licensed under the terms of the {}",
    "Distributed under the {}",
    "The text is available under {}",
    "Use of this source code is governed by the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)
VERSIONS = (
    "",
    "",
    "license",
    "2.0",
    "3.0 or later",
    "4.0",
    "4.0 International License",
    "version 2.0",
    "version 3",
)

# Names of licences outside these families, and synthetic hard negatives that resemble licence notices.
OTHER_LICENSE_NAMES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "Open Government Licence",
    "GNU Free Documentation License",
    "European Union Public Licence",
    "General Terms and Conditions",
    "same license",
)
HARD_NEGATIVES = (
    "She studied copyright law at MIT",
    "The talk was recorded at MIT with permission",
    "A professor from MIT spoke about civil rights",
    "Reprinted by permission of the MIT Press",
    "The Apache helicopter was built under licence abroad",
    "His driving license was suspended by the general court",
    "The general public has no permission to enter the commons",
    "All seats are reserved, and passengers have rights",
    "Ask the author for permission to copy this software",
    "The redistribution of wealth was debated in public",
    "See the license file for details",
    "Copyright 2020 by the authors",
)

# Every notice contains at least one of these substrings (case-insensitive).
CUES = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "released under",
    "distributed under",
    "available under",
    "governed by",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "vorbehalten",
    "droits",
    "derechos",
)
