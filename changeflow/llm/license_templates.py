"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text that maps to a `label`. A `verbatim` template must match as a whole phrase."""

    name: str
    label: str
    text: str
    verbatim: bool = False


def _verbatim_template(label: str, text: str) -> Template:
    return Template(text, label, text, verbatim=True)


# Phrases that indicate a license family wherever they appear in a document.
KEY_PHRASES = (
    _verbatim_template("cc-by", "CC BY"),
    _verbatim_template("gpl", "General Public License"),
    _verbatim_template("reserved", "All rights reserved"),
)

_CREATIVE_COMMONS_TEMPLATES = tuple(
    _verbatim_template(f"cc-by-{terms.lower()}", f"CC BY-{terms} {version}")
    for terms in ("SA", "ND", "NC", "NC-SA", "NC-ND")
    for version in ("2.0", "2.5", "3.0", "4.0")
)

_SPDX_TEMPLATES = tuple(
    _verbatim_template(label, f"SPDX-License-Identifier: {label}")
    for label in (
        "agpl",
        "apache-2.0",
        "bsd",
        "cc0",
        "gpl",
        "isc",
        "lgpl",
        "mit",
        "mpl-2.0",
    )
)

# Names commonly used to reference each license.
_LICENSE_NAME_TEMPLATES = (
    _verbatim_template("agpl", "Affero General Public License"),
    _verbatim_template("apache-2.0", "Apache License 2.0"),
    _verbatim_template("apache-2.0", "Apache License, Version 2.0"),
    _verbatim_template("cc-by", "Creative Commons Attribution"),
    _verbatim_template("cc0", "CC0 1.0"),
    _verbatim_template("gfdl", "GNU Free Documentation License"),
    _verbatim_template("gpl-2.0", "GNU General Public License, version 2"),
    _verbatim_template("gpl-3.0", "GNU General Public License, version 3"),
    _verbatim_template("lgpl", "Lesser General Public License"),
    _verbatim_template("mit", "MIT License"),
    _verbatim_template("mpl-2.0", "Mozilla Public License, Version 2.0"),
)

# Standard grant clauses and file headers of common open-source licenses.
_LICENSE_GRANT_TEMPLATES = (
    Template(
        "Apache 2.0 header",
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ),
    Template(
        "BSD conditions",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.""",
    ),
    Template(
        "GPL header",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version of the License, or (at your option) any later version. This program is distributed
        in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
        warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    ),
    Template(
        "ISC grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "MIT grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "MPL 2.0 header",
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "Unlicense dedication",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
    ),
)

DEFAULT_TEMPLATES = (
    *KEY_PHRASES,
    *_CREATIVE_COMMONS_TEMPLATES,
    *_SPDX_TEMPLATES,
    *_LICENSE_NAME_TEMPLATES,
    *_LICENSE_GRANT_TEMPLATES,
)
