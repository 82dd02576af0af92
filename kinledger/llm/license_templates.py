"""Reference templates for matching licence notices, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-Proprietary"

# Common names for each licence, as used in notices and licence file titles.
_LICENSE_NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
_PHRASES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
)

# Standard headers and grant paragraphs, as published by the licence stewards.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_PARAGRAPHS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": _BSD_TERMS + _BSD_THIRD_CLAUSE,
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "GPL-2.0": _GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("GNU General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("GNU Affero General Public License", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}

TEMPLATES = (
    *(
        (spdx, phrase.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for phrase in _PHRASES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *_PARAGRAPHS.items(),
)
