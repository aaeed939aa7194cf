"""Templates for common licenses: standard license texts, file header notices and typical one-line statements."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One ``wording`` of a ``license``, named by its SPDX identifier where it has one."""

    license: str
    terms: str
    wording: str


# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_TWO_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License.
"""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_NOTICE = """
    you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software
    Foundation, either version {version} of the License, or (at your option) any later version.
"""
# Identifier, name and version of the GNU licenses.
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
# Code, name and terms of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", "under the terms of the MIT License"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("ISC", "permissive", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-2-Clause", "permissive", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    LicenseTemplate("BSD-3-Clause", "permissive", "under the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "under the Apache License 2.0"),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            identifier, "copyleft", wording.format(name=name, version=version)
        )
        for identifier, name, version in _GNU
        for wording in (_GNU_NOTICE, "under the GNU {name}, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", terms, wording)
        for code, name, terms in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for wording in (
            f"under CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
    ),
)
_SPDX_TAG_TEMPLATES = {
    LicenseTemplate(name, terms, f"SPDX-License-Identifier: {name}")
    for name, terms, _ in _TEXT_TEMPLATES
    if terms != "reserved"
}
TEMPLATES = (*_TEXT_TEMPLATES, *sorted(_SPDX_TAG_TEMPLATES))
