"""Reference text for licence detection: names, signature sentences, and grant, denial and mention templates."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's name variants and the sentences unique to its licence texts."""

    names: Sequence[str] = ()
    sentences: Sequence[str] = ()


def _gnu_license_names(*variants: tuple[str, str]) -> list[str]:
    full_names = [
        f"GNU {qualifier} General Public License" for qualifier, _ in variants
    ]
    return full_names + [
        name
        for _, abbr in variants
        for name in (f"GNU {abbr}", abbr, f"{abbr}v2", f"{abbr}v3")
    ]


def _creative_commons_names(*variants: str) -> list[str]:
    """Return the abbreviated and full names of each variant, such as `BY-NC`."""
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    legacy = terms | {"NC": "Non Commercial", "ND": "NoDerivs", "SA": "Share Alike"}
    full_names = [
        " ".join(map(lookup.get, variant.split("-")))
        for variant in variants
        for lookup in (terms, legacy)
    ]
    return [f"CC {variant}" for variant in variants] + [
        f"Creative Commons {name}" for name in full_names
    ]


FAMILIES: Mapping[str, LicenseFamily] = {
    "AGPL": LicenseFamily(
        _gnu_license_names(("Affero", "AGPL")),
        [
            "specifically designed to ensure cooperation with the community in the case of network server software"
        ],
    ),
    "Apache": LicenseFamily(
        ["Apache License", "Apache Software License", "Apache"],
        [
            "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
            "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free",
        ],
    ),
    "BSD": LicenseFamily(
        [
            "BSD License",
            "BSD 2-Clause License",
            "BSD 3-Clause License",
            "BSD-style license",
            "BSD",
        ],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
        ],
    ),
    "CC-BY": LicenseFamily(_creative_commons_names("BY")),
    "CC-BY-NC": LicenseFamily(_creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND")),
    "CC-BY-ND": LicenseFamily(_creative_commons_names("BY-ND")),
    "CC-BY-SA": LicenseFamily(_creative_commons_names("BY-SA")),
    "GPL": LicenseFamily(
        _gnu_license_names(("", "GPL")),
        [
            "General Public License does not permit incorporating your program into proprietary programs"
        ],
    ),
    "ISC": LicenseFamily(
        ["ISC License", "ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        ],
    ),
    "LGPL": LicenseFamily(
        _gnu_license_names(("Lesser", "LGPL"), ("Library", "LGPL")),
        [
            "You may place library facilities that are a work based on the Library side by side in a single library"
        ],
    ),
    "MIT": LicenseFamily(
        ["MIT License", "Expat License", "MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        ],
    ),
    "MPL": LicenseFamily(
        ["Mozilla Public License", "MPL"], ["You can obtain one at mozilla.org/MPL/2.0"]
    ),
    "proprietary": LicenseFamily(
        sentences=[
            "All rights reserved",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ]
    ),
    "public-domain": LicenseFamily(
        ["CC0", "Creative Commons Zero", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons",
        ],
    ),
}

# Licences that belong to none of the families.
UNLISTED_LICENSES = (
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public License",
    "GNU Free Documentation License",
    "Open Database License",
    "SIL Open Font License",
)

# In the templates below, `{}` is a placeholder for the licence name and `^` marks the start of a paragraph.
_VERBS = "licensed", "released", "distributed", "published", "provided", "available"
_NEGATIONS = "not", "is not", "never", "no longer", "isn't", "aren't"

GRANT_TEMPLATES = (
    *(
        f"{verb} under {article} {{}}"
        for verb in _VERBS
        for article in ("the", "a", "")
    ),
    "under the terms of the {}",
    "subject to the terms of the {}",
    "are subject to the {}",
    "is governed by a {}",
    "SPDX-License-Identifier: {}",
    "^ License: {}",
    "^ {} Version",
)

DENIAL_TEMPLATES = (
    *(
        f"{negation} {verb} under the {{}}"
        for verb in _VERBS
        for negation in _NEGATIONS
    ),
    "not under the terms of the {}",
    "not subject to the terms of the {}",
    "cannot be distributed under the {}",
    "may not be released under a {}",
)

MENTION_TEMPLATES = (
    "compatible with the {}",
    "use the {} instead",
    "such as the {}",
    "unlike the {}",
    "the history of the {}",
    "it complements the {}",
    "a talk about {}",
    "what does the {} require",
)
