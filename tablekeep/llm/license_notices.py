"""Names and standard notices for common licenses. Full license texts are in the `license_texts` directory."""

from functools import cache
from importlib.resources import files
from typing import NamedTuple


class Notice(NamedTuple):
    """A license's name, identifying paragraph or full text. Licenses in a `family` have nearly identical wording."""

    license: str
    family: str
    text: str


# Families that span multiple SPDX identifier prefixes. Any other prefix is its own family.
FAMILIES = {"AGPL": "GPL", "LGPL": "GPL", "0BSD": "ISC"}

# GNU licenses as (SPDX prefix, title, versions).
GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("1.0", "3.0")),
)
GNU_NAME_TEMPLATES = (
    "{title}, version {version}",
    "{title} v{version}",
    "{stem} version {version}",
    "{stem}v{version}",
    "{stem}-{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
)
GNU_TAG_SUFFIXES = ("-only", "-or-later")

# Creative Commons licenses as (short name, long name), followed by the versions in use.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Names and standard paragraphs of other licenses, keyed by SPDX identifier where one exists.
OTHER_NOTICE_TEXTS = {
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD"),
    "CC0-1.0": ("CC0 1.0",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "ISC": (
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    "MIT-0": ("MIT No Attribution", "MIT-0 License"),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "MPL 1.1"),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "MPL 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}


@cache
def built_in_notices() -> tuple[Notice, ...]:
    """Return the names, standard paragraphs, full texts and SPDX tags of common licenses."""
    license_files = sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
    gnu = [
        (
            f"{stem}-{version}",
            template.format(stem=stem, title=title, version=version_text),
        )
        for stem, title, versions in GNU_LICENSES
        for version in versions
        for version_text in (version, version.removesuffix(".0"))
        for template in GNU_NAME_TEMPLATES
    ]
    creative_commons = [
        (f"CC-{short_name}-{version}", f"{title} {version}")
        for short_name, long_name in CREATIVE_COMMONS
        for version in CREATIVE_COMMONS_VERSIONS
        for title in (f"CC {short_name}", f"Creative Commons {long_name}")
    ]
    notices = [
        *gnu,
        *creative_commons,
        *((name, text) for name, texts in OTHER_NOTICE_TEXTS.items() for text in texts),
    ]
    notices += [
        (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
        for file in license_files
    ]
    tags = [(name, name) for name, _ in notices] + [
        (name, name + suffix) for name, _ in gnu for suffix in GNU_TAG_SUFFIXES
    ]
    notices += [(name, f"SPDX-License-Identifier: {tag}") for name, tag in tags]
    return tuple(
        Notice(name, _get_license_family(name), text)
        for name, text in dict.fromkeys(notices)
    )


def _get_license_family(name: str) -> str:
    stem = name.partition("-")[0]
    return FAMILIES.get(stem, stem)
