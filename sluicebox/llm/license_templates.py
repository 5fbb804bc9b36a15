"""Default templates for license detection."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license: a notice, a short text or the long-form terms."""

    license: str
    kind: str
    text: str
    long_form: bool = False


# Maps each SPDX identifier to its license category, followed by the names used in notices.
LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC0-1.0": ("public domain", "CC0 1.0 Universal"),
    "Unlicense": ("public domain",),
    "LicenseRef-Proprietary": ("restricted",),
}
# Common one-line license notices.
NOTICES = (
    "Licensed under {name}.",
    "Released under {name}.",
    "Distributed under {name}.",
    "This work is licensed under {name}.",
    "This project is licensed under {name}.",
)
# Contains <identifier>.txt for each license with a bundled full text or standard header.
TEXT_FOLDER = Path(__file__).with_name("license_texts")
# Contains the long-form terms those headers refer to, without the "how to apply" sections.
TERMS_FOLDER = Path(__file__).with_name("license_terms")


def load_standard_templates() -> list[LicenseTemplate]:
    """Load each license's SPDX tag, one-line notices, text or standard header, and long form."""
    templates = []
    for spdx_id, (kind, *names) in LICENSES.items():
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += [notice.format(name=name) for name in names for notice in NOTICES]
        texts += [
            path.read_text("utf-8") for path in TEXT_FOLDER.glob(f"{spdx_id}.txt")
        ]
        templates += [LicenseTemplate(spdx_id, kind, text) for text in texts]
        for path in TERMS_FOLDER.glob(f"{spdx_id}.txt"):
            templates.append(
                LicenseTemplate(spdx_id, kind, path.read_text("utf-8"), long_form=True)
            )
    return templates
