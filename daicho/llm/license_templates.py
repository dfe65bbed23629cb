"""Text templates for well-known public licenses and their notices, labelled with SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a ``license``. The ``required`` words distinguish it from near-identical templates."""

    license: str
    text: str
    required: str = ""


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""
_GNU_NOTICE = "licensed under the GNU {kind} General Public License, version {version}"

# GNU licenses as (SPDX identifier, variant, version).
_GNU = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Creative Commons license terms as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "Released under the MIT License", "MIT"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2"
    ),
    Template("MPL-2.0", _MPL, "Mozilla"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    *(
        Template(
            spdx_id,
            text.format(kind=variant, version=version),
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in _GNU
        for text in (_GNU_HEADER, _GNU_NOTICE)
    ),
    *(
        Template(f"CC-{abbreviation}-4.0", text, f"{required_terms} 4")
        for abbreviation, full_name in _CREATIVE_COMMONS
        for text, required_terms in (
            (f"Licensed under CC {abbreviation} 4.0", f"CC {abbreviation}"),
            (
                f"licensed under a Creative Commons {full_name} 4.0 International License",
                full_name,
            ),
        )
    ),
    Template(
        "LicenseRef-all-rights-reserved", "All rights reserved", "all rights reserved"
    ),
)
