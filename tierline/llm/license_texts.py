"""Wording of common licence notices and short licence texts, by SPDX identifier."""

#: Words that name a licence or its publisher, besides those of the identifiers.
NAMES = frozenset(
    "0bsd affero agpl agplv3 apache artistic boost bsd bsl cc cc0 cddl creative eclipse epl eupl gnu gpl gplv2 gplv3 isc lgpl lgplv2 "
    "lgplv3 mit mozilla mpl ofl unlicense wtfpl x11 zlib".split()
)
#: Words that tell kinds of one licence apart.  Other texts use them too.
KINDS = frozenset(
    "alike attribution by clause commercial derivatives derivs later lesser library modified nc nd new noderivatives noderivs "
    "noncommercial only sa share sharealike simplified zero".split()
)

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)

LICENSES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
     "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
     "included in all copies or substantial portions of the Software."),
    ("ISC",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD_START),
    ("BSD-3-Clause",
     _BSD_START + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "Contents of this file are subject to the Mozilla Public License Version 1.1."),
    ("MIT-0", "Licensed under the MIT-0 License."),
    ("MIT-0", "Licensed under the MIT No Attribution License."),
    ("MIT-0",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
     "is furnished to do so."),
    ("Apache-2.0 OR MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ("ISC", "Licensed under the ISC License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("HPND",
     "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is hereby "
     "granted, provided that the above copyright notice appear in all copies and that both that copyright notice and this permission "
     "notice appear in supporting documentation."),
    ("BSD-4-Clause",
     _BSD_START + " 3. All advertising materials mentioning features or use of this software must display the following "
     "acknowledgement: This product includes software developed by the copyright holder. 4. Neither the name of the copyright holder "
     "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior "
     "written permission."),
    *((f"BSD-{n}-Clause", f"Licensed under the {name} License.")
      for n, names in ((2, ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")), (3, ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")))
      for name in names),
    ("CC0-1.0", "Released under CC0."),
    ("CC0-1.0", "Released under the CC0 License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under Creative Commons Zero v1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
     "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
     "non-commercial, and by any means."),
    ("Zlib", "Licensed under the zlib License."),
    ("Zlib",
     "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
     "redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you "
     "must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product "
     "documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not "
     "be misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."),
    ("BSL-1.0",
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
     "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
     "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do "
     "so, all subject to the following."),
]

# Licences named with their version, which is written in several ways.
for _id, _name, _version in (
    ("Apache-2.0", "Apache License", "2.0"), ("MPL-2.0", "Mozilla Public License", "2.0"), ("MPL-1.1", "Mozilla Public License", "1.1"),
    ("EPL-2.0", "Eclipse Public License", "2.0"), ("EPL-1.0", "Eclipse Public License", "1.0"), ("BSL-1.0", "Boost Software License", "1.0"),
):
    LICENSES += [(_id, f"Licensed under the {_name} {v}{_version}.") for v in ("", "v", "Version ") if (_id, v) != ("Apache-2.0", "Version ")]
    LICENSES.append((_id, f"Licensed under {_id}."))
    if _id[:3] == "EPL":
        _start = "This program and the accompanying materials are made available under the terms of the"
        LICENSES += [(_id, f"{_start} {_name} {v}{_version}.") for v in ("", "v")]
LICENSES.append(("Apache-2.0", "Licensed under the Apache 2.0 License."))

# The GNU licences, each for one version only or for later ones too.
for _short, _name, _versions in (
    ("GPL", "General", ("2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", ("3",)),
):
    for _version in _versions:
        _id = f"{_short}-{_version}" if "." in _version else f"{_short}-{_version}.0"
        _name_version = f"GNU {_name} Public License, version {_version}"
        _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation"
        for _end, _later in (("", ""), ("-or-later", " or later"), ("-or-later", "+")):
            LICENSES += [
                (_id + _end, f"{_start} the {name}{_later}.")
                for _start in ("This work is licensed under", "Licensed under")
                for name in (_name_version, f"GNU {_name} Public License v{_version}", f"{_short}, version {_version}", f"{_short} v{_version}", f"{_short}v{_version}")
            ]
            LICENSES.append((_id + _end, f"Licensed under {_id}{_later}."))
        LICENSES += [
            (_id, f"This program is free software: {_terms}, version {_version} of the License."),
            (f"{_id}-or-later", f"This program is free software: {_terms}, either version {_version} of the License, or (at your option) any later version."),
        ]

# Creative Commons licences, by their short and their full names.
for _kind, _name in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
        _full = _name if _version == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        _apart = _full.replace("NonCommercial", "Non-Commercial").replace("ShareAlike", "Share Alike")
        LICENSES.append((f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}."))
        for _words in dict.fromkeys((_full, _apart)):
            LICENSES += [
                (f"CC-{_kind}-{_version}", f"This work is licensed under a Creative Commons {_words} {_version} {_area} License."),
                (f"CC-{_kind}-{_version}", f"Licensed under a Creative Commons {_words} {_version} License."),
            ]
