"""Built-in license templates, written in the markup described in ``license_scan``."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text pattern with the ``label`` it assigns. ``kind`` determines its confidence."""

    label: str
    kind: str
    markup: str


# Confidence that a matched label applies to the document, by template kind.
CONFIDENCE = {"mention": 0.3, "notice": 0.8, "terms": 1.0}


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _var(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSE = _var("spelling", "license|licence")
_WORK = _var("work", "work|program|software|library|file|code|document|content|project")
_LICENSED_UNDER = (
    f"{_optional(f'This {_WORK} is')} {_var('verb', 'licensed|released|distributed|available')}"
    f" under {_optional('the terms of')} {_optional(_var('article', 'the|a'))}"
)
_SPDX_TAG = "SPDX-License-Identifier:"
_HOLDER = _var("holder", ".{1,12}")
_COPYRIGHT = _optional(f"Copyright {_var('copyright', '.{1,20}')}")


def _version(major: int) -> str:
    variants = (f"version {major}", f"v {major}", f"v{major}", str(major))
    return f"{_var('version', '|'.join(variants))}{_optional('.0')}"


# Mentions of a license family by name only.
MENTIONS = (
    Template("gpl", "mention", "GNU General Public License"),
    Template("apache", "mention", "Apache License"),
    Template("cc-by", "mention", "CC BY"),
    Template("mit", "mention", "MIT License"),
)

# Maps each GNU license's SPDX identifier to its name and major version.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public", 2),
    "gpl-3.0": ("GNU General Public", 3),
    "lgpl-3.0": ("GNU Lesser General Public", 3),
    "agpl-3.0": ("GNU Affero General Public", 3),
}

# Maps each Creative Commons abbreviation to its full name.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Each license's name as it appears in a "licensed under ..." notice.
_LICENSE_NAMES = {
    "mit": f"MIT {_LICENSE}",
    "isc": f"ISC {_LICENSE}",
    "apache-2.0": f"Apache {_LICENSE}, {_version(2)}",
    "mpl-2.0": f"Mozilla Public {_LICENSE}, {_version(2)}",
    "bsd-2-clause": f"BSD 2-Clause {_LICENSE}",
    "bsd-3-clause": f"BSD 3-Clause {_LICENSE}",
    "cc0-1.0": f"CC0 {_optional('1.0')}",
    **{
        label: f"{name} {_LICENSE}, {_version(major)}"
        for label, (name, major) in _GNU_LICENSES.items()
    },
    **{
        f"cc-{abbr.lower()}-4.0": _var("name", f"CC {abbr}|Creative Commons {name}")
        + _version(4)
        for abbr, name in _CREATIVE_COMMONS_LICENSES.items()
    },
}

# Notices that declare a work's license or reserve all rights.
NOTICES = (
    *(
        Template(label, "notice", f"{_LICENSED_UNDER} {name}")
        for label, name in _LICENSE_NAMES.items()
    ),
    *(Template(label, "notice", f"{_SPDX_TAG} {label}") for label in _LICENSE_NAMES),
    *(
        Template(
            label,
            "notice",
            "is free software: you can redistribute it and/or modify it under the terms of the"
            f" {name} License as published by the Free Software Foundation,"
            f" {_optional('either')} version {major} {_optional('of the License')}"
            f" {_optional('or (at your option) any later version')}",
        )
        for label, (name, major) in _GNU_LICENSES.items()
    ),
    Template(
        "mpl-2.0",
        "notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("all-rights-reserved", "notice", f"{_COPYRIGHT} All rights reserved."),
)

_SOFTWARE = _var("software", "Software|Materials")
_BULLET = _var("bullet", ".{0,1}")
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED {_optional(f"BY {_HOLDER}")} "AS IS"'

# The grants and conditions of short licenses, up to the start of their disclaimers.
TERMS = (
    Template(
        "mit",
        "terms",
        f"""{_COPYRIGHT} Permission is hereby granted, free of charge, to any person obtaining a
        copy of this software and associated documentation files (the "{_SOFTWARE}"), to deal in
        the {_SOFTWARE} without restriction, including {_optional("without limitation")} the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} {_var("verb", "is|are")}
        furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice {_optional("(including the next paragraph)")} shall be included in
        all copies or substantial portions of the {_SOFTWARE}.
        THE {_SOFTWARE} {_var("verb", "IS|ARE")} PROVIDED "AS IS" """,
    ),
    Template(
        "bsd-2-clause", "terms", f"{_COPYRIGHT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
    ),
    Template(
        "bsd-3-clause",
        "terms",
        f"""{_COPYRIGHT} {_BSD_CONDITIONS} {_BULLET} Neither the name of {_HOLDER} nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission. {_BSD_DISCLAIMER}""",
    ),
    Template(
        "isc",
        "terms",
        f"""{_COPYRIGHT} Permission to use, copy, modify, and{_optional("/or")} distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" """,
    ),
    Template(
        "unlicense",
        "terms",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES, *TERMS)
