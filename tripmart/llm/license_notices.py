"""Templates for common licence notices, grouped by licence family."""

_GNU_NAMES = {
    "AGPL": "GNU Affero General Public License",
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "CC-BY": "Attribution",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-SA": "Attribution-ShareAlike",
}

# Names used for each family in one-line notices.
LICENSE_NAMES = {
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ],
    "BSD": ["the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"],
    "CC0": ["CC0 1.0", "the Creative Commons Zero Public Domain Dedication"],
    "MIT": ["the MIT License"],
    "MPL": ["the Mozilla Public License 2.0", "MPL-2.0"],
    **{
        family: [
            f"the {name}",
            f"the {name}, version 3",
            f"{family}-3.0",
            f"the {family}v3",
        ]
        + [f"the {name}, version 2", f"{family}-2.0", f"the {family}v2"]
        * (family != "AGPL")
        for family, name in _GNU_NAMES.items()
    },
    **{
        family: [f"{family} {version}" for version in ("3.0", "4.0")]
        + [f"a Creative Commons {name} {version} License" for version in ("3.0", "4.0")]
        + [f"a Creative Commons {name} 4.0 International License"]
        for family, name in _CREATIVE_COMMONS_NAMES.items()
    },
}

# Phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = [
    "Available under",
    "Distributed under the terms of",
    "Licensed under",
    "Released under",
    "This work is licensed under",
]

# SPDX identifiers, as they appear after "SPDX-License-Identifier:".
SPDX_IDENTIFIERS = {
    "AGPL": ["AGPL-3.0"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC0": ["CC0-1.0"],
    "GPL": ["GPL-2.0", "GPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT"],
    "MPL": ["MPL-2.0"],
    **{family: [f"{family}-4.0"] for family in _CREATIVE_COMMONS_NAMES},
}

# Excerpts from licence texts and standard headers.
CLAUSES = {
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Proprietary": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {name} as published by the Free Software Foundation"
        ]
        for family, name in _GNU_NAMES.items()
    },
}

# Sentences with similar vocabulary that do not grant any of these licences.
HARD_NEGATIVES = [
    "A driving license is available under certain conditions.",
    "All seats are reserved, and human rights apply to all.",
    "Distributed under the terms of a separate commercial agreement.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the Boost Software License 1.0.",
    "SPDX-License-Identifier: Zlib",
    "The Apache web server, version 2.0, was released in 2002.",
    "The creative work of the House of Commons is free of charge.",
    "The general public may obtain a copy of this file.",
    "The prisoner was released under the terms of the treaty.",
    "They studied at MIT and use BSD and GNU software.",
    "This restaurant is licensed under the law of the state.",
]

# All notice templates, as (family, text) pairs.
TEMPLATES = (
    *(
        (f, f"{prefix} {name}.")
        for f, names in LICENSE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
    *(
        (f, f"SPDX-License-Identifier: {i}")
        for f, ids in SPDX_IDENTIFIERS.items()
        for i in ids
    ),
    *((f, clause) for f, clauses in CLAUSES.items() for clause in clauses),
)
