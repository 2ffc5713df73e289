"""Training data and reference notices for the licence classifier."""

# Sentences from the standard notices and texts of each licence family.
LICENCE_NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Distributed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is marked with CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Synthetic sentences that use licence vocabulary but are not licence statements.
HARD_NEGATIVES = (
    "She lost her driving license and applied for a copy at the office.",
    "The restaurant is licensed to sell wine under the terms of its lease.",
    "A professor at MIT released a new version of the study.",
    "The Apache lived in the mountains long before the railway came.",
    "The general public may use the library free of charge.",
    "All seats are reserved, and all passengers have the same rights.",
    "Creative work is hard to do in the House of Commons.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "Version 2.0 of the software fixes 3 or 4 faults in the source code.",
    "Smoking is strictly prohibited in any part of this building.",
    "The foundation published a dedicated domain for its international program.",
    "Permission was granted to modify the form, provided that both parties met.",
)

# Too common to use as unigram features. Bigrams of two stop words are excluded as well.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "any",
    "are",
    "as",
    "at",
    "be",
    "been",
    "by",
    "can",
    "for",
    "has",
    "in",
    "is",
    "it",
    "may",
    "no",
    "of",
    "on",
    "one",
    "or",
    "that",
    "the",
    "this",
    "to",
    "was",
    "with",
    "you",
)
