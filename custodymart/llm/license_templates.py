"""Templates and exact-match phrases for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license ``label``. Templates in a ``family`` are similar, so each block keeps only the best match."""

    label: str
    family: str
    text: str


# Maps each phrase to its license label. A phrase matches only when its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices and characteristic sentences from the public license texts. Templates that distinguish versions or
# variants have fewer than ten distinct words, so every word must match at the default threshold.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate("apache-2", "apache", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("apache-2", "apache", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("bsd", "bsd", "SPDX-License-Identifier: BSD Clause"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate("mpl-2", "mozilla", "Mozilla Public License 2.0"),
    LicenseTemplate("gpl-2", "gnu", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-2", "gnu", "SPDX-License-Identifier: GPL-2.0"),
    LicenseTemplate("gpl-3", "gnu", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-3", "gnu", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "lgpl-2.1", "gnu", "GNU Lesser General Public License, version 2.1"
    ),
    LicenseTemplate("lgpl-3", "gnu", "GNU Lesser General Public License, version 3"),
    LicenseTemplate("agpl-3", "gnu", "GNU Affero General Public License, version 3"),
    LicenseTemplate("cc-by", "creative commons", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by", "creative commons", "Creative Commons Attribution License"
    ),
    LicenseTemplate("cc-by-sa", "creative commons", "CC BY-SA 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "creative commons",
        "Creative Commons Attribution-ShareAlike License",
    ),
    LicenseTemplate("cc-by-nd", "creative commons", "CC BY-ND 4.0"),
    LicenseTemplate(
        "cc-by-nd",
        "creative commons",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    LicenseTemplate("cc-by-nc", "creative commons", "CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "creative commons",
        "Creative Commons Attribution-NonCommercial License",
    ),
    LicenseTemplate("cc-by-nc-sa", "creative commons", "CC BY-NC-SA 4.0"),
    LicenseTemplate(
        "cc-by-nc-sa",
        "creative commons",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    LicenseTemplate("cc-by-nc-nd", "creative commons", "CC BY-NC-ND 4.0"),
    LicenseTemplate(
        "cc-by-nc-nd",
        "creative commons",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    LicenseTemplate("cc0", "public domain", "CC0 1.0 Universal"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
