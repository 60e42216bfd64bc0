"""Licence names, passages and sentence templates used to train the licence classifier."""

from dataclasses import dataclass

UNKNOWN = "unknown"
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


@dataclass(frozen=True)
class LicenceFamily:
    """A licence family, identified by its ``names`` and by ``passages`` unique to its texts.

    ``short_names`` are ambiguous, so they only count as a licence in the right context.
    """

    names: tuple[str, ...] = ()
    short_names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


CATALOGUE = {
    "MIT": LicenceFamily(
        ("MIT License", "MIT-style license", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        ("Apache",),
        (
            "www.apache.org/licenses/LICENSE-2.0",
            "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive,"
            " no-charge, royalty-free, irrevocable copyright license",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        ("BSD",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        ("GPL",),
        (
            "does not permit incorporating your program into proprietary programs",
            "If the modified program normally reads commands interactively when run, you must"
            " cause it, when started running for such interactive use",
            "Some devices are designed to deny users access to install or run modified versions of"
            " the software inside them",
        ),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv2",
            "LGPLv3",
        ),
        ("LGPL",),
        (
            "A program that contains no derivative of any portion of the Library, but is designed"
            " to work with the Library by being compiled or linked with it",
            "You may place library facilities that are a work based on the Library side by side in"
            " a single library together with other library facilities",
        ),
    ),
    "AGPL": LicenceFamily(
        (
            "GNU Affero General Public License",
            "Affero GPL",
            "GNU AGPL",
            "AGPL-3.0",
            "AGPLv3",
        ),
        ("AGPL",),
        (
            "your modified version must prominently offer all users interacting with it remotely"
            " through a computer network",
            "specifically designed to ensure cooperation with the community in the case of network"
            " server software",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
        ("MPL",),
        (
            "If a copy of the MPL was not distributed with this file",
            "All distribution of Covered Software in Source Code Form, including any Modifications"
            " that You create or to which You contribute",
            "No one other than Netscape has the right to modify the terms",
        ),
    ),
    "EPL": LicenceFamily(
        ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
        ("EPL",),
        (
            "The Eclipse Foundation is the initial Agreement Steward",
            "Any use, reproduction or distribution of the program constitutes recipient's"
            " acceptance of this agreement",
        ),
    ),
    "CC-BY": LicenceFamily(
        (
            "Creative Commons Attribution",
            "CC BY 3.0",
            "CC BY 4.0",
            "creativecommons.org/licenses/by",
        ),
        ("CC BY",),
    ),
    "CC-BY-SA": LicenceFamily(
        (
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-Share Alike",
            "CC BY-SA",
            "creativecommons.org/licenses/by-sa",
        )
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
            "CC BY-ND",
            "creativecommons.org/licenses/by-nd",
        )
    ),
    "CC-BY-NC": LicenceFamily(
        (
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-Non-Commercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "creativecommons.org/licenses/by-nc",
        ),
        passages=("in whole or in part, for NonCommercial purposes only",),
    ),
    "Public-Domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        passages=(
            "released into the public domain",
            "dedicated to the public domain",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives,"
            " abandons, and surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
    ALL_RIGHTS_RESERVED: LicenceFamily(
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced",
        )
    ),
    # Other licences. Their texts cite the families above and must not be misclassified as them.
    UNKNOWN: LicenceFamily(
        (
            "Artistic License",
            "Boost Software License",
            "Business Source License",
            "European Union Public License",
            "GNU Free Documentation License",
            "Microsoft Public License",
            "Open Database License",
            "Server Side Public License",
            "SIL Open Font License",
            "zlib License",
        ),
        passages=(
            "The purpose of this License is to make a manual, textbook, or other",
            "You may copy and distribute the Document in any medium, either commercially or"
            " noncommercially",
            "The intent of this document is to state the conditions under which a Package may be"
            " copied",
            "The origin of this software must not be misrepresented; you must not claim that you"
            " wrote the original software",
        ),
    ),
}

# Optional version suffixes appended to a licence name.
VERSION_SUFFIXES = (
    "",
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " v2",
    " 4.0",
    " 4.0 International License",
)

# Positive examples: sentences that grant licence {0}, and in some cases also {1}.
GRANT_TEMPLATES = (
    "Licensed under {0}.",
    "Licensed under the {0}.",
    "Licensed under the {0} (the License); you may not use this file except in compliance.",
    "Licensed under either of {0} or {1} at your option.",
    "Dual licensed under the {0} and {1} licenses.",
    "Released under the {0}.",
    "Copyright 2019 The Authors, released under {0}.",
    "Distributed under the terms of the {0}.",
    "Distributed under the {0}, see the accompanying file for details.",
    "This work is licensed under a {0}.",
    "This project is licensed under the terms of the {0}.",
    "This project is {0} licensed.",
    "This package uses the {0}.",
    "This software is provided under the {0} or, at your option, the {1}.",
    "This file is covered by the {0}.",
    "This is an open access article under the {0}.",
    "This article is published under {0}, which permits use provided that the source is cited.",
    "This Source Code Form is subject to the terms of the {0}.",
    "The contents of this file are subject to the {0}.",
    "The data are made available under {0}.",
    "The source code is offered under the {0}, and the manual under the {1}.",
    "The license of this repository is {0}.",
    "Text is available under the {0}; additional terms may apply.",
    "Content is available under {0} unless otherwise noted.",
    "Except where noted, content on this site is shared under a {0}.",
    "Use of this source code is governed by a {0} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {0} as published by the Free Software Foundation.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of"
    " the {0} or any later version.",
    "You should have received a copy of the {0} along with this program.",
    "You may reuse this material according to the {0}.",
    "You can copy and adapt it as the {0} permits.",
    "The {0} applies to all files in this directory.",
    "SPDX-License-Identifier: {0}",
    "SPDX-License-Identifier: {0}-or-later",
    "SPDX-License-Identifier: {0} OR {1}",
    "SPDX-License-Identifier: ({0} AND {1})",
    "License: {0}",
    "License: {0} or {1}",
    "Author: A. Writer, License: {0}, Status: stable",
    "@license {0}",
    "Image credit: A. Painter, {0}",
    "Photo by A. Walker / {0}",
    "{0}",
    "The {0}",
    "Our library adopts the {0}.",
    "The dataset comes with the {0}.",
)

# Sentence parts for generating additional grants, and the negations that turn them into denials.
SUBJECTS = (
    "This work",
    "The code",
    "Our software",
    "The library",
    "All content",
    "The text",
    "It",
)
PREDICATES = (
    "licensed under",
    "licensed as",
    "released under",
    "released as",
    "distributed under",
    "published under",
    "provided under",
    "shared under",
    "available under",
    "covered by",
    "governed by",
    "subject to",
)
NEGATIONS = ("not", "not", "never", "no longer")

# Negative examples: sentences that deny licence {0} or only mention it.
MENTION_TEMPLATES = (
    "This file is not licensed under the {0}.",
    "These images are not covered by the {0}.",
    "The logo may not be used under {0}.",
    "The program is no longer distributed under the {0}.",
    "The manual was never released under the {0}.",
    "It cannot be made available under the terms of the {0}.",
    "The font isn't offered under a {0}.",
    "It is licensed under neither the {0} nor the {1}.",
    "The {0} does not apply to these files.",
    "We do not use the {0}.",
    "The {0} is a popular choice among developers.",
    "The {0} was written long ago.",
    "What is the difference between the {0} and the {1}?",
    "Is the {0} compatible with the {1}?",
    "Our terms are incompatible with the {0}.",
    "Should I choose {0} or {1} for my project?",
    "Unlike the {0}, it asks for little.",
    "It is shorter than the {0}.",
    "Many licenses, such as the {0}, require attribution.",
    "The talk was about the history of the {0}.",
    "Critics of the {0} say that it is vague.",
    "The court found a violation of the {0}.",
    "Lawyers often discuss the {0}.",
)

# Unrelated sentences that resemble a licence notice.
HARD_NEGATIVES = (
    "She studied at MIT and later got her driving license.",
    "The book was published by MIT Press.",
    "He trained under MIT professors.",
    "The Apache web server was released under pressure from its users.",
    "The site runs under Apache 2.4 on a BSD machine.",
    "All seats are reserved, and the rights of all passengers are protected.",
    "The fish were released into the public pond.",
    "A gnu, a BSD daemon and the Mozilla lizard watched the eclipse.",
    "The club plays in the EPL.",
    "Permission to use the hall is granted free of charge to any person.",
    "Send it by mail, with a cc by 5 to the office.",
    "Er kommt mit einer Lizenz, und alle sind dabei.",
    "Mit 2 Freunden fährt sie mit.",
)

# The contexts in which a short name can be confirmed as a licence.
SHORT_NAME_TEMPLATES = (
    "under {}",
    "under the {}",
    "terms of the {}",
    "license {}",
    "license is {}",
    "identifier {}",
    "{} license",
    "{} licenses",
    "{} licensed",
    "{} version",
    "{} 0 0",
)
