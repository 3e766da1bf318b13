"""Standard license texts and notice templates, keyed by SPDX identifier."""

from __future__ import annotations

# Placeholder identifiers for notices that do not name a license.
SEE_LICENSE_FILE = "LicenseRef-See-License-File"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""

# The grant clause for short licenses, or the prescribed file header for long ones.
_LICENSE_TEXTS = {
    "0BSD": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted.
    """,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "Artistic-1.0": """
        The intent of this document is to state the conditions under which a Package may be copied,
        such that the Copyright Holder maintains some semblance of artistic control over the
        development of the package, while giving the users of the package the right to use and
        distribute the Package in a more-or-less customary fashion, plus the right to make
        reasonable modifications.
    """,
    "Artistic-2.0": """
        This license establishes the terms under which a given free software Package may be copied,
        modified, distributed, and/or redistributed. The intent is that the Copyright Holder
        maintains some artistic control over the development of that Package while still keeping
        the Package available as open source and free software.
    """,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "BSL-1.0": """
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy
        of the software and accompanying documentation covered by this license (the "Software") to
        use, reproduce, display, distribute, execute, and transmit the Software, and to prepare
        derivative works of the Software, and to permit third-parties to whom the Software is
        furnished to do so, all subject to the following:
    """,
    "CC0-1.0": """
        To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work. CC0 1.0 Universal
    """,
    "EPL-1.0": """
        This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v1.0 which accompanies this distribution, and is available at
    """,
    "EPL-2.0": """
        This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "LGPL-3.0": """
        This version of the GNU Lesser General Public License incorporates the terms and conditions
        of version 3 of the GNU General Public License, supplemented by the additional permissions
        listed below.
    """,
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
    """,
    "MPL-1.1": """
        The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "PostgreSQL": """
        Permission to use, copy, modify, and distribute this software and its documentation for any
        purpose, without fee, and without a written agreement is hereby granted, provided that the
        above copyright notice and this paragraph and the following two paragraphs appear in all
        copies.
    """,
    "PSF-2.0": """
        This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual
        or Organization ("Licensee") accessing and otherwise using this software ("Python") in
        source or binary form and its associated documentation.
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:
    """,
}

# Other common variants: the Apache grant clause, the ASF header, and references to a license file.
_ADDITIONAL_LICENSE_TEXTS = [
    (
        "Apache-2.0",
        """
        Grant of Copyright License. Subject to the terms and conditions of this License, each
        Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge,
        royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of,
        publicly display, publicly perform, sublicense, and distribute the Work and such Derivative
        Works in Source or Object form.
        """,
    ),
    (
        "Apache-2.0",
        """
        Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements. See the NOTICE file distributed with this work for additional information
        regarding copyright ownership. The ASF licenses this file to You under the Apache License,
        Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at
        """,
    ),
    (SEE_LICENSE_FILE, "See the LICENSE file for details."),
    (
        SEE_LICENSE_FILE,
        "See the LICENSE file in the project root for license information.",
    ),
    (
        SEE_LICENSE_FILE,
        "Use of this source code is governed by a license that can be found in the LICENSE file.",
    ),
]

# GNU license names and versions, and their shared header template.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_SUFFIXES = ("-only", "-or-later")
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option)
    any later version.
"""

# GNU Free Documentation License versions and header template.
_GFDL_VERSIONS = ("1.1", "1.2", "1.3")
_GFDL_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
    Free Documentation License, Version {} or any later version published by the Free Software
    Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.
"""

# Creative Commons license conditions, and the jurisdiction label for each version.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# License names, aliases and prefixes used in one-line notices.
_LICENSE_NAMES = {
    "Apache-1.1": "the Apache Software License, Version 1.1",
    "Apache-2.0": "the Apache License, Version 2.0",
    "Artistic-2.0": "the Artistic License 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "BUSL-1.1": "the Business Source License 1.1",
    "CC0-1.0": "CC0 1.0 Universal",
    "CDDL-1.0": "the Common Development and Distribution License (CDDL), Version 1.0",
    "CDDL-1.1": "the Common Development and Distribution License (CDDL), Version 1.1",
    "EPL-1.0": "the Eclipse Public License v 1.0",
    "EPL-2.0": "the Eclipse Public License v 2.0",
    "EUPL-1.2": "the European Union Public Licence v. 1.2",
    "ISC": "the ISC License",
    "MIT": "the MIT License",
    "MPL-1.1": "the Mozilla Public License, Version 1.1",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "ODbL-1.0": "the Open Database License (ODbL)",
    "OFL-1.1": "the SIL Open Font License, Version 1.1",
    "SSPL-1.0": "the Server Side Public License, version 1",
    **{
        spdx: f"the {name}, version {version}"
        for spdx, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": f"CC {terms} {version}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
}
_LICENSE_ALIASES = {
    **{
        spdx: f"the {spdx.replace('-', 'v').removesuffix('.0')}"
        for spdx in _GNU_LICENSES
    },
    **{
        f"CC-{terms}-{version}": f"a Creative Commons {conditions} {version} {scope} License"
        for terms, conditions in _CC_TERMS.items()
        for version, scope in _CC_VERSIONS.items()
    },
}
_NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)


def build_standard_templates() -> list[tuple[str, str]]:
    """Return an (SPDX identifier, template text) pair for each variant of each license."""
    names = [*_LICENSE_NAMES.items(), *_LICENSE_ALIASES.items()]
    identifiers = list(_LICENSE_TEXTS | _LICENSE_NAMES)
    tags = [(spdx, spdx) for spdx in identifiers]
    tags += [
        (spdx, spdx + suffix) for spdx in _GNU_LICENSES for suffix in _GNU_SUFFIXES
    ]
    return [
        *_LICENSE_TEXTS.items(),
        *_ADDITIONAL_LICENSE_TEXTS,
        *(
            (spdx, _GNU_HEADER.format(*fields))
            for spdx, fields in _GNU_LICENSES.items()
        ),
        *(
            (f"GFDL-{version}", _GFDL_HEADER.format(version))
            for version in _GFDL_VERSIONS
        ),
        *(
            (spdx, f"{prefix} {name}")
            for spdx, name in names
            for prefix in _NOTICE_PREFIXES
        ),
        *((spdx, f"SPDX-License-Identifier: {tag}") for spdx, tag in tags),
        *((spdx, f"License: {spdx}") for spdx in identifiers),
    ]
