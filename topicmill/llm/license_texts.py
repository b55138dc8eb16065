"""Wording of licences and notices as templates, by label.

``<<optional>> ... <</optional>>`` encloses words that may be missing;
``<<var N>>`` stands for up to N words. Case and punctuation do not count.
"""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
<<optional>>and associated documentation files<</optional>> <<var 4>> to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software"""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met"""

_BSD_SOURCE_AND_BINARY = """<<optional>>1<</optional>> Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. <<optional>>2<</optional>> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """<<optional>>3<</optional>> Neither the name of <<var 12>> nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<var 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<var 12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_notice(name: str, version: str) -> str:
    return f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as
    published by the Free Software Foundation<<optional>>, either<</optional>> version {version} of the License"""


#: Complete licences, which tell variants apart and leave out altered ones.
LICENCES = {
    "mit-full": f"""{_MIT_GRANT}, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<optional>>(including the next paragraph)<</optional>>
        shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR
        A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var 12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc-full": """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var 12>> BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
        THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-clause": f"{_BSD_GRANT}: {_BSD_SOURCE_AND_BINARY} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_GRANT}: {_BSD_SOURCE_AND_BINARY} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
        the following restrictions: <<optional>>1<</optional>> The origin of this software must not be misrepresented; you must
        not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the
        product documentation would be appreciated but is not required. <<optional>>2<</optional>> Altered source versions must
        be plainly marked as such, and must not be misrepresented as being the original software. <<optional>>3<</optional>>
        This notice may not be removed or altered from any source distribution.""",
}

#: Grants and notices, which name a licence without holding all of it.
NOTICES = {
    "mit-text": _MIT_GRANT,
    "isc-text": """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose
        with or without fee is hereby granted""",
    "bsd-text": _BSD_GRANT,
    "apache-2.0": "Licensed under the Apache License, Version 2.0 <<optional>>(the License)<</optional>>",
    "gpl-2.0": "licensed under <<optional>>the terms of<</optional>> the GNU General Public License, version 2",
    "gpl-3.0": """licensed under <<optional>>the terms of<</optional>> the GNU General Public License, version 3
        <<optional>>or <<var 3>> later<</optional>>""",
    "gpl-2.0-notice": _gnu_notice("General", "2"),
    "gpl-3.0-notice": _gnu_notice("General", "3"),
    "lgpl-2.1-notice": _gnu_notice("Lesser General", "2.1"),
    "lgpl-3.0-notice": _gnu_notice("Lesser General", "3"),
    "agpl-3.0-notice": _gnu_notice("Affero General", "3"),
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-4.0": "licensed under <<optional>>a<</optional>> CC-BY-NC 4.0 <<optional>>license<</optional>>",
    "mit-notice": "released under the MIT License",
}
