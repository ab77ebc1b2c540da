"""Templates of common license texts, labels and names, used for license detection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from pathlib import Path

LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)
"""License categories, ordered from most to least permissive."""

TEMPLATE_KINDS = ("text", "label", "name")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

SYSTEM_LICENSE_DIR = "/usr/share/common-licenses"
"""The directory where Debian-based systems store the full texts of long licenses."""


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a license to match against.

    A ``text`` counts as a license grant even on a fuzzy match, and a ``label`` only on an exact
    match. A ``name`` also needs an exact match, and is only a mention unless its sentence grants
    the license.
    """

    license: str
    terms: str
    text: str
    kind: str = "text"


# Public licenses keyed by SPDX identifier: (category, versions, full names).
_LICENSES = {
    "CC0": ("public_domain", ["1.0"], ["Creative Commons Zero"]),
    "Unlicense": ("public_domain", [], []),
    "MIT": ("permissive", [], ["MIT License"]),
    "ISC": ("permissive", [], ["ISC License"]),
    "Zlib": ("permissive", [], ["zlib License"]),
    "BSD-2-Clause": (
        "permissive",
        [],
        ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        [],
        ["BSD 3-Clause", "3-Clause BSD", "New BSD License"],
    ),
    "BSL": ("permissive", ["1.0"], ["Boost Software License"]),
    "Apache": (
        "permissive",
        ["1.1", "2.0"],
        ["Apache License", "Apache Software License"],
    ),
    "Artistic": ("permissive", ["1.0", "2.0"], ["Artistic License"]),
    "MPL": ("copyleft", ["1.0", "1.1", "2.0"], ["Mozilla Public License"]),
    "EPL": ("copyleft", ["1.0", "2.0"], ["Eclipse Public License"]),
    "CDDL": (
        "copyleft",
        ["1.0", "1.1"],
        ["Common Development and Distribution License"],
    ),
    "EUPL": ("copyleft", ["1.1", "1.2"], ["European Union Public License"]),
    "GPL": ("copyleft", ["1.0", "2.0", "3.0"], ["GNU General Public License"]),
    "LGPL": (
        "copyleft",
        ["2.0", "2.1", "3.0"],
        ["GNU Lesser General Public License", "GNU Library General Public License"],
    ),
    "AGPL": ("copyleft", ["3.0"], ["GNU Affero General Public License"]),
    "GFDL": ("copyleft", ["1.1", "1.2", "1.3"], ["GNU Free Documentation License"]),
}
_FSF_CLAUSE = "as published by the Free Software Foundation;"
_NAME_PREFIXES = ("the", "an", "or", "under", "license:")
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

# Grants and conditions of the short licenses. Disclaimers are omitted because they vary and do not
# identify the license.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction"""
_MIT_CONDITIONS = """including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:"""
_BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_LICENSE_TEXTS = (
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}, {_MIT_CONDITIONS}"),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS}"),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}"),
    ("ISC", _ISC_GRANT),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# URLs and titles that are sufficient on their own to declare a license.
_LICENSE_LABELS = {
    "Apache-2.0": "www.apache.org/licenses/LICENSE-2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-1.0": "GNU General Public License, Version 1, February 1989",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License, Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    ALL_RIGHTS_RESERVED: "All rights reserved",
}


def _name_variants(code: str, version: str, titles: list[str]) -> Iterator[str]:
    yield f"{code} {version}"
    yield from (f"{title} {version}" for title in titles)
    for version_variant in dict.fromkeys(
        [version, version.removesuffix(".0")] if version else []
    ):
        yield from (f"{title} version {version_variant}" for title in [code, *titles])
        for title in (title for title in titles if title.startswith("GNU")):
            yield from (
                f"{title} {_FSF_CLAUSE} {qualifier} version {version_variant}"
                for qualifier in ("", "either")
            )


def _names() -> Iterator[LicenseTemplate]:
    for code, (category, versions, titles) in _LICENSES.items():
        for version in versions or [""]:
            spdx_id = f"{code}-{version}".rstrip("-")
            yield LicenseTemplate(
                spdx_id, category, f"SPDX-License-Identifier: {spdx_id}", "label"
            )
            for name in _name_variants(code, version, titles):
                # Templates need three words, so prefix two-word names and skip one-word names.
                n_words = len(name.replace("-", " ").split())
                for prefix in {1: (), 2: _NAME_PREFIXES}.get(n_words, [""]):
                    yield LicenseTemplate(
                        spdx_id, category, f"{prefix} {name}".strip(), "name"
                    )


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    for code, (name, category) in _CREATIVE_COMMONS.items():
        legacy_name = name.replace("NoDerivatives", "NoDerivs").replace(
            "ShareAlike", "Share Alike"
        )
        titles = [
            f"CC {code}",
            f"Creative Commons {name}",
            f"Creative Commons {legacy_name}",
        ]
        for title, version in product(
            dict.fromkeys(titles), _CREATIVE_COMMONS_VERSIONS
        ):
            yield LicenseTemplate(
                f"CC-{code}-{version}", category, f"{title} {version}", "label"
            )


_NAME_TEMPLATES = (*_names(), *_creative_commons_templates())
_CATEGORY_BY_LICENSE = {
    template.license: template.terms for template in _NAME_TEMPLATES
} | {ALL_RIGHTS_RESERVED: "proprietary"}

STANDARD_TEMPLATES = (
    *_NAME_TEMPLATES,
    *(
        LicenseTemplate(spdx_id, _CATEGORY_BY_LICENSE[spdx_id], text)
        for spdx_id, text in _LICENSE_TEXTS
    ),
    *(
        LicenseTemplate(spdx_id, _CATEGORY_BY_LICENSE[spdx_id], label, "label")
        for spdx_id, label in _LICENSE_LABELS.items()
    ),
)


def load_full_text_templates(
    directory: str = SYSTEM_LICENSE_DIR,
) -> tuple[LicenseTemplate, ...]:
    """Load templates from files in a local directory with names like ``GPL-3`` or ``MIT.txt``.

    A name without a version defaults to 1.0. Symlinks and unrecognized files are skipped, and a
    missing directory gives an empty tuple.
    """
    files = (
        file for file in sorted(Path(directory).glob("*")) if not file.is_symlink()
    )
    return tuple(
        LicenseTemplate(
            spdx_id, _CATEGORY_BY_LICENSE[spdx_id], file.read_text(errors="replace")
        )
        for file in files
        for version_suffix in ("", ".0", "-1.0")
        if (spdx_id := file.name.removesuffix(".txt") + version_suffix)
        in _CATEGORY_BY_LICENSE
    )
