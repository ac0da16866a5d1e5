"""Usual wordings of common licenses, by SPDX identifier.

``NOTICES`` are passages that may vary a little.  Words in braces tell a license from its
variants and must occur as they are.  ``PHRASES`` are short and occur word for word.
"""

from __future__ import annotations

GNU = [
    ("GPL-1.0", "GPL", "General", "1", "February 1989"), ("GPL-2.0", "GPL", "General", "2", "June 1991"),
    ("GPL-3.0", "GPL", "General", "3", "29 June 2007"), ("LGPL-2.0", "LGPL", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "LGPL", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "LGPL", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "AGPL", "Affero General", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
              "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
              "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
              "other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "{promote products derived from this software} without specific prior written permission.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction")
_MIT_RIGHTS = (_MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
               "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT_TERMS = (_MIT_RIGHTS + ", subject to the following conditions: The above copyright notice and this permission notice shall "
              "be included in all copies or substantial portions of the Software.")
_COMBINE = ("Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a "
            "work licensed under {{version 3 of the GNU {} Public License}} into a single combined work, and to convey the resulting work.")

NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT),
    ("MIT", _MIT_TERMS),
    ("MIT-0", _MIT_RIGHTS[:-len("do so")] + "{do so. THE SOFTWARE IS PROVIDED} \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
    ("JSON", _MIT_TERMS + " {The Software shall be used for Good, not Evil.}"),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2}.0."),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("CC-BY-NC-4.0", "Licensed under {CC BY-NC 4.0}."),
    ("BSD-2-Clause", _BSD_START),
    ("BSD-3-Clause", f"{_BSD_START} 3. {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_START} 3. All {{advertising materials mentioning features}} or use of this software must display "
                     f"the following acknowledgement: This product includes software developed by the organization. 4. {_BSD_NAMES}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, {provided that the above copyright notice} and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity "
                "that creates, contributes to the creation of, or owns Covered Software."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
                "(defined below) upon the creator and subsequent owner(s)"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software "
                "and accompanying documentation covered by this license"),
    # From the middle of long texts, where no heading names the license.
    ("GPL-2.0", "You may copy and distribute verbatim {copies of the Program's source code} as you receive it, in any medium, provided "
                "that you conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of "
                "warranty; keep intact all the notices that {refer to this License} and to the absence of any warranty"),
    ("GPL-3.0", _COMBINE.format("Affero General")),
    ("AGPL-3.0", _COMBINE.format("General")),
    ("AGPL-3.0", "if you modify the Program, your modified version must prominently offer all users {interacting with it remotely "
                 "through a computer network} (if your version supports such interaction) an opportunity to receive the "
                 "Corresponding Source of your version"),
]
for _id, _, _kind, _version, _date in GNU:
    _name = f"GNU {_kind} Public License"
    NOTICES += [
        (_id, f"This work is licensed under the {{{_name}, version {_version}}}."),
        (_id, f"You can redistribute it and/or modify it under the terms of the {{{_name}}} as published by the Free Software "
              f"Foundation, either {{version {_version}}} of the License"),
        (_id, f"{{{_name} Version {_version}}}, {_date} Copyright (C) Free Software Foundation, Inc. Everyone is permitted to "
              "copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ]
for _code, _name in CREATIVE_COMMONS.items():
    NOTICES += [
        (f"CC-{_code}-4.0", f"This work is licensed under a {{Creative Commons {_name} 4.0}} International License."),
        (f"CC-{_code}-4.0", f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                            f"conditions of this {{Creative Commons {_name} 4.0}} International Public License"),
    ]

_NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0", "Apache License, Version 2",
                   "Apache 2.0", "Apache 2.0 License", "Apache-2.0 License", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License"],
    "ISC": ["ISC License", "ISC Licence"], "0BSD": ["0BSD License", "Zero-Clause BSD License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0 License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "Unlicense": ["Unlicense", "Unlicense License"], "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0 License", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
}
for _id, _short, _kind, _version, _ in GNU:
    _long = f"GNU {_kind} Public License"
    _NAMES[_id] = [name for v in sorted({_version, _id.rsplit("-", 1)[1]}) for name in (
        *(f"{n}{between}{v}" for n in (_long, f"GNU {_short}", _short) for between in (" ", " v", " version ")),
        f"{_short}v{v}", f"GNU {_short}v{v}", f"version {v} of the {_long}", f"version {v} of the {_short}")]
for _code, _name in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _titles = {_name, _name.replace("NoDerivatives", "NoDerivs")}
        _NAMES[f"CC-{_code}-{_version}"] = [f"CC {_code} {_version}"] + [
            f"Creative Commons {t} {_version}{end}" for t in sorted(_titles)
            for end in ("", " License", " International", " International License", " Unported License", " Generic License")]

PHRASES = [(license_, f"under {article}{name}") for license_, names in _NAMES.items() for name in names
           for article in ("", "the ", "a ", "an ", "the terms of the ")]
PHRASES += [(license_, f"SPDX-License-Identifier: {license_}{end}") for license_ in _NAMES
            for end in (("", "-only", "-or-later") if "GPL" in license_ else ("",))]
PHRASES += [(license_, wording.format(license_)) for license_ in (*_NAMES, "MIT-0")
            for wording in ("License: {}", "{} licensed", "licensed under {}", "licensed under the {} license")]
