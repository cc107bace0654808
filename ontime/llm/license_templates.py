"""Wording of common licences: the short texts whole, the long ones by their title and usual notice.

Each entry is a licence with its version and one wording.  Case, punctuation and spacing do not count.
"""

BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
GNU_LICENSES = (
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
)
CREATIVE_COMMONS = (
    ("CC-BY-4.0", "Attribution", "BY"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial", "BY-NC"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives", "BY-ND"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike", "BY-SA"),
)

TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
     TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", BSD_TWO_CLAUSES),
    ("BSD-2-Clause", BSD_TWO_CLAUSES + BSD_DISCLAIMER),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER),
    ("BSL-1.0", """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy
     at http://www.boost.org/LICENSE_1_0.txt)"""),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
     rights to this software to the public domain worldwide. This software is distributed without any warranty."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("ISC", "Released under the ISC License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT_GRANT),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
     publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
     any purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
     held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
     software for any purpose, including commercial applications, and to alter it and redistribute it freely"""),
    *((key, f"This work is licensed under the GNU {name}, version {version}.") for key, name, version, _ in GNU_LICENSES),
    *((key, f"GNU {name} Version {version}, {date}") for key, name, version, date in GNU_LICENSES),
    *((key, GNU_NOTICE.format(work=work, name=name, version=version))
      for key, name, version, _ in GNU_LICENSES for work in ("program", "library")),
    *((key, f"This work is licensed under a Creative Commons {name} 4.0 International License.")
      for key, name, _ in CREATIVE_COMMONS),
    *((key, f"Licensed under CC {code} 4.0.") for key, _, code in CREATIVE_COMMONS),
)
