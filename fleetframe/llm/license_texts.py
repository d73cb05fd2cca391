"""Text templates for common licences and licence notices, by SPDX identifier."""

from __future__ import annotations

# Licence names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "EPL-2.0": "the Eclipse Public License, Version 2.0",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}

# Stop words that a notice can omit and still identify the same licence.
FILLER_WORDS = "the license version licensed released"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

TEMPLATES: tuple[tuple[str, str], ...] = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MPL),
    ("GPL-2.0", _GNU.format("General", 2)),
    ("GPL-3.0", _GNU.format("General", 3)),
    ("LGPL-2.1", _GNU.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU.format("Affero General", 3)),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, name in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released")
    ),
    *(
        (spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in (*_LICENSE_NAMES, "Unlicense")
    ),
)
