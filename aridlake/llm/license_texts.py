"""Names and notices of common licence families, as they stand in published files."""

NAMES = {
    "agpl-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "bsd": ["BSD License", "3-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"],
    "cc-by": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0", "CC BY 3.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0", "CC BY-NC 3.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0", "CC BY-SA 3.0"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0", "CC0-1.0"],
    "gpl-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "gpl-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL v3", "LGPL-2.1"],
    "mit": ["MIT License", "MIT license", "MIT"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0", "MPL-2.0"],
}
"""How the licences of each family are called."""

FRAMES = [
    "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This project is distributed under the terms of the {} license.",
    "License: {}", "SPDX-License-Identifier: {}", "Available under the {}; see the LICENSE file for details.",
]
"""One-line notices; the name takes the place of the braces."""

NOTICES = {
    "agpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version.",
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in "
                  "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                  "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer.",
    "cc0": "To the extent possible under law, the author has dedicated all copyright and related and neighboring "
           "rights to this work to the public domain worldwide.",
    "gpl-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation; either version 2 of the License, "
               "or (at your option) any later version.",
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 3 of the License, "
               "or (at your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
            "or (at your option) any later version.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           'associated documentation files (the "Software"), to deal in the Software without restriction, including '
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
               "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}
"""Notices that files carry in their headers."""

OTHER = [
    "All rights reserved. No part of this publication may be reproduced without permission of the publisher.",
    "You need a driving licence to rent a car here.", "Her licence was renewed last year by the city.",
    "The committee gave permission to open the new licensed bar next to the station.",
    "The court discussed copyright in music and the rights of the author.",
    "This software is proprietary; use is subject to the licence agreement with the vendor.",
    "Ask for permission before you copy or distribute the minutes of the meeting.",
    "The public domain of the village is open to everyone during summer.",
    "The shop is licensed to sell fireworks in December.",
]
"""Sentences that speak of licences or rights and name no family."""

CUES = ["licen", "copyright", "permi", "public domain", "redistribut", "gpl", "apache", "creative commons", "mozilla",
        "the mit", "under mit", "warrant", "applicable law", "software", "neighboring", "version", "conditions",
        "sublicen", "as is", "merge, publish", "granted", "gnu "]
"""Parts of notices and names, in lower case."""

NAME_CUES = r"\b(?:MIT|(?i:cc[ -]by|cc0|mpl|bsd))\b"
"""Short names, as whole words; "mit" is a common word in some languages.

Every name in its frame, every notice and every part of one that serves as an example holds one of
these or of ``CUES``.
"""
