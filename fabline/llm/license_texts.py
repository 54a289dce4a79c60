"""Published licence texts, licence names and the phrases of short notices."""

import re
from importlib.resources import files

GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: """

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Short licence texts by identifier.
TEXTS = {
    "MIT": GRANT + """

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": BSD_START + BSD_END,
    "BSD-3-Clause": BSD_START + BSD_NAMES + BSD_END,
    "ISC": ISC_GRANT + """, provided that the above copyright notice and this permission notice appear in all copies.

""" + ISC_END,
    "0BSD": ISC_GRANT + ".\n\n" + ISC_END,
}

#: Postal and web addresses that editions of the GNU licences give for their publisher.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
             "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]


def long_texts() -> list[tuple[str, str]]:
    """Identifier and text of the long licences, with and without the advice after their terms, for every address."""
    found = []
    for file in files("fabline.llm").joinpath("license_files").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for part in {text, terms, terms + end}:
            found += [(name, re.sub("51 Franklin Street.*USA", address, part)) for address in ADDRESSES]
    return found


#: Titles above a text, besides the names below.
TITLES = {
    "MIT": ["MIT License (MIT)", "MIT License (Expat)", "Expat License"],
    "BSD-2-Clause": ["2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "FreeBSD License", "BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License",
                     "Revised BSD License", "BSD License"],
    "ISC": ["ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
}

#: Names under which notices cite a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "0BSD": ["Zero-Clause BSD License", "0BSD"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2", "GPL-2.0-only", "GPL-2.0-or-later"],
    "GPL-3.0": ["GNU General Public License, version 3.0", "GNU General Public License, version 3", "GPL-3.0", "GPLv3",
                "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1", "LGPLv2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Phrases of one-line notices around a name.
NOTICES = ["{}", "licensed under {}", "licensed under the {}", "released under {}", "released under the {}",
           "distributed under the {}", "available under the {}", "this work is licensed under {}",
           "this work is licensed under the {}", "this work is licensed under a {}", "this software is licensed under the {}",
           "this project is licensed under the {}", "SPDX-License-Identifier: {}", "License: {}",
           "licensed under the terms of the {}", "distributed under the terms of the {}"]

GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
#: Phrases of the standard notices, which may run over several lines.
PASSAGES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(k, phrase.format(kind, version)) for k, kind, version in GNU for phrase in (
        "GNU {} Public License as published by the Free Software Foundation; either version {} of the License",
        "GNU {} Public License as published by the Free Software Foundation; version {} of the License",
        "GNU {} Public License as published by the Free Software Foundation, version {}",
        "GNU {} Public License version {} as published by the Free Software Foundation")],
]

#: Spellings that count as equal, after lower-casing.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "sub license": "sublicense", "licenced": "licensed",
    "organisation": "organization", "authorised": "authorized", "authorisation": "authorization",
    "favour": "favor", "fulfil ": "fulfill ", "recognise": "recognize", "utilisation": "utilization",
    "acknowledgement": "acknowledgment", "judgement": "judgment", "merchantibility": "merchantability",
    "non-commercial": "noncommercial", "per cent": "percent", "whilst": "while", "copyright owner": "copyright holder",
    "and/or": "and or", "https://": "http://",
}
