"""Templates for detecting common licenses: one-line declarations, SPDX tags and standard notices."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

from backlot.llm.wording import words_of


class LicenseNotice(NamedTuple):
    """A notice template and its SPDX identifier. Each key phrase, marked with braces, must match contiguously.

    A one-line declaration starts with a prefix such as "Licensed under", which several license names may share.
    ``lead_in_words`` is the number of words in that prefix.
    """

    license: str
    terms: str
    wording: str
    lead_in_words: int = 0

    @property
    def is_declaration(self) -> bool:
        """Whether this is a one-line declaration, which must match within a single sentence."""
        return self.lead_in_words > 0


UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# License categories, ordered from least to most restrictive.
LICENSE_TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    UNKNOWN,
)

# Inserting one of these words into a license name turns it into a different license.
RESTRICTING_WORDS = frozenset(
    "affero alike commercial derivatives lesser nc nd sa".split()
)

_LEAD_INS = (
    *[
        f"{{{verb}}} {{under}}"
        for verb in ("Licensed", "Available", "Distributed", "Published", "Released")
    ],
    "{Under the terms of}",
    "{License:}",
)

# Maps each SPDX identifier to its license category and the aliases used in declarations.
_LICENSE_NAMES = {
    "MIT": ("permissive", ["the {MIT License}"]),
    "ISC": ("permissive", ["the {ISC License}"]),
    "BSD-2-Clause": (
        "permissive",
        ["the {BSD 2-Clause} License", "the {2-Clause BSD} License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["the {BSD 3-Clause} License", "the {3-Clause BSD} License"],
    ),
    "Apache-2.0": (
        "permissive",
        ["the {Apache} License, {Version 2.0}", "the {Apache License 2.0}"],
    ),
    "MPL-2.0": (
        "copyleft",
        [
            "the {Mozilla} Public License, {version 2.0}",
            "the {Mozilla Public License 2.0}",
        ],
    ),
    "GPL-2.0": (
        "copyleft",
        ["the {GNU} General Public License, {version 2}", "{GPL version 2}"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the {GNU} General Public License, {version 3}", "{GPL version 3}"],
    ),
    "LGPL-2.1": (
        "copyleft",
        [
            "the {GNU Lesser} General Public License, {version 2.1}",
            "{LGPL version 2.1}",
        ],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["the {GNU Lesser} General Public License, {version 3}", "{LGPL version 3}"],
    ),
    "AGPL-3.0": (
        "copyleft",
        ["the {GNU Affero} General Public License, {version 3}", "{AGPL version 3}"],
    ),
    "GFDL-1.3": ("copyleft", ["the {GNU} Free {Documentation} License, version {1.3}"]),
    "CC0-1.0": ("public_domain", ["{CC0} 1.0 Universal"]),
    **{
        f"CC-BY{spdx_suffix}-4.0": (
            terms,
            [
                f"a {{Creative Commons}} {{Attribution}}{name_suffix} {{4.0}} International License"
            ],
        )
        for spdx_suffix, name_suffix, terms in [
            ("", "", "permissive"),
            ("-SA", "-{ShareAlike}", "copyleft"),
            ("-ND", "-{NoDerivatives}", "no_derivatives"),
            ("-NC", "-{NonCommercial}", "non_commercial"),
            ("-NC-SA", "-{NonCommercial}-{ShareAlike}", "non_commercial"),
            ("-NC-ND", "-{NonCommercial}-{NoDerivatives}", "non_commercial"),
        ]
    },
}

# Category of each license recognized in SPDX expressions.
TERMS_BY_LICENSE = {spdx: terms for spdx, (terms, _) in _LICENSE_NAMES.items()} | {
    "Unlicense": "public_domain"
}

# These identifiers have other meanings, so they only match directly after a prefix that mentions licensing.
_AMBIGUOUS_LICENSES = ("MIT", "ISC")

_NON_COMMERCIAL = "LicenseRef-Non-Commercial"

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {%s}
    General Public License as published by the Free Software Foundation, either {version %s} of the License, or (at your
    option) any later version."""

_BSD_NOTICE = """{Redistribution} and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# The grant paragraph of each license's standard notice.
_STANDARD_NOTICES = {
    "MIT": """Permission is hereby granted, {free} of {charge}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or {without} {fee}
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": _BSD_NOTICE
    + """ Neither the name of the copyright holder nor the names of its contributors may be used to {endorse} or promote
        products derived from this software without specific prior written permission.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_NOTICE % ("GNU", "2"),
    "GPL-3.0": _GNU_NOTICE % ("GNU", "3"),
    "LGPL-2.1": _GNU_NOTICE % ("GNU Lesser", "2.1"),
    "LGPL-3.0": _GNU_NOTICE % ("GNU Lesser", "3"),
    "AGPL-3.0": _GNU_NOTICE % ("GNU Affero", "3"),
}


def _build_declarations(spdx: str, terms: str, names: list[str]) -> list[LicenseNotice]:
    return [
        LicenseNotice(spdx, terms, f"{prefix} {name}", len(words_of(prefix)))
        for prefix in _LEAD_INS
        for name in names
    ]


def _iter_one_line_notices() -> Iterator[LicenseNotice]:
    for spdx, (terms, names) in _LICENSE_NAMES.items():
        yield from _build_declarations(
            spdx,
            terms,
            names if spdx in _AMBIGUOUS_LICENSES else [*names, f"{{{spdx}}}"],
        )
    for spdx, prefix in product(
        _AMBIGUOUS_LICENSES, ("Licensed under", "Licensed under the", "License:")
    ):
        yield LicenseNotice(
            spdx, TERMS_BY_LICENSE[spdx], f"{{{prefix} {spdx}}}", lead_in_words=2
        )
    yield from _build_declarations(
        _NON_COMMERCIAL,
        "non_commercial",
        ["{CC BY-NC}", "{Creative Commons} {NonCommercial}"],
    )
    for phrase in (
        "non-commercial use only",
        "non-commercial purposes only",
        "not for commercial use",
    ):
        yield LicenseNotice(_NON_COMMERCIAL, "non_commercial", f"{{{phrase}}}")


NOTICES = (
    *_iter_one_line_notices(),
    *[
        LicenseNotice(spdx, TERMS_BY_LICENSE[spdx], template)
        for spdx, template in _STANDARD_NOTICES.items()
    ],
    LicenseNotice(
        "Unlicense",
        "public_domain",
        "This is free and {unencumbered} software released into the {public domain}.",
    ),
    LicenseNotice(
        "LicenseRef-All-Rights-Reserved", PROPRIETARY, "{All rights reserved}"
    ),
)

# The license is determined by the SPDX expression that follows this tag.
SPDX_TAG = LicenseNotice("", UNKNOWN, "{SPDX-License-Identifier}")
