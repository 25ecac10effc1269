"""Known licence texts and the sentences that name a licence."""

from __future__ import annotations

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# SPDX identifier, title and text. Copyright lines and titles do not matter to the lookup.
LICENCE_TEXTS = [
    ("MIT", "MIT License", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _AS_IS),
    ("BSD-2-Clause", "BSD 2-Clause License", f"{_BSD}\n{_BSD_AS_IS}"),
    ("BSD-3-Clause", "BSD 3-Clause License", f"{_BSD}\n{_BSD_NAMES}\n{_BSD_AS_IS}"),
    ("ISC", "ISC License", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _ISC_AS_IS),
    ("0BSD", "BSD Zero Clause License", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.
""" + _ISC_AS_IS),
    ("Apache-2.0", "Apache License notice", """Licensed under the Apache License, Version 2.0 (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""),
]

# SPDX identifier and the digests of the canonical form of long licence texts: editions with another address, with and
# without the appendix on how to apply them.
LICENCE_DIGESTS = [
    ("Apache-2.0", ["237c66fb072fea7bd1521da952b386b67e3115180cd5a08a3159b1e59e6eafca",
                    "6bf1b72dc212a2aeed6fd92a422e22e595d5230db58fbabfdcf0963978a42f84",
                    "6fb8411669deea22294b6190fad00b8e39899d0b7b6c5cf97a3b15b47e129c38",
                    "75acde0fb516a7ba4597dfc23680cf78281f7fae7f3b74a78e06ef83c1c375c6",
                    "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff"]),
    ("CC-BY-SA-4.0", ["6fd32d7fe30fa66c101714769c97e3e375bdf90cc19532508e2dfb4d98a92a9d"]),
    ("CC0-1.0", ["cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"]),
    ("GPL-2.0", ["1152ef090ac87d261615d5735711392f93ce1a8d8ba7584fd0bbf1dd29ca3139",
                 "184a2335deb42be227f71e5c7b70fa8e6b78c0b7d1b520cf7403fea9a83c833b",
                 "34cacbc5d4c8288f220e8dfade5276e6f76704f67150b4388c9ed3e3ff88cd90",
                 "44e3a67d6462e1e12533637efc3df0e861641a6b2dc9a7fcc744eefe00598168",
                 "65480c363fb3a863d7d2e1661c045bfdd0c907f410bd026ca2b90213cbe0a197",
                 "96a5003e7d708dea4cff7f58b2f8d6d081d57e77de67dc46669102dc513bc892",
                 "9e0d19ebb4d1e8ad19417429bc93e87b087671ae0903e46275ea3e669f5f1481",
                 "a62ec802fe31324a8dfae0cfe6ff55eb39a5258ee37a833a95ebd68719923304",
                 "aeb94751b530bbd27bc9ec9d2e055743a86e6d71ca3e5a558cc79d3b27754b87",
                 "e16f0470a8f4003707331e6085c46359cf1b402d044941dc8d24fe4275722170",
                 "f1412332f5361d2a392bb637c3844ed3a32b7d701ac0e7abacce50b34a9a3afb"]),
    ("GPL-3.0", ["03ce20483c17d6469ab298c51c038562fb10ee6f2c72c07fb612e3bb0b0f42e4",
                 "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
                 "3e1ad9def86fb7fa8ac9b34df338c2422e3dcdc857d8ef37273d3965ed961e35",
                 "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636"]),
    ("LGPL-2.1", ["48e60ff43c5035c8b1c8eaf75c5c828dc81ef71d95b8940760328f260e1f2d47",
                  "7edc36d96fb714ef3c18312b5f2483a97085463f69aab5c83cee4ed3e7e60016",
                  "a6742add8db4ff9ba6917da0bd1f95927436acfd65ae81933f1e9a859d38d9fa",
                  "d00d08192018b2217de04b223449941a18a7cb07d0c025393948065a12eb0fb2"]),
    ("LGPL-3.0", ["aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"]),
    ("MPL-2.0", ["f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"]),
]

# SPDX identifier and the names that sentences use for the licence.
LICENCE_NAMES = [
    ("MIT", ["MIT License", "MIT"]),
    ("Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"]),
    ("BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("BSD-3-Clause", ["BSD 3-Clause License", "New BSD License"]),
    ("ISC", ["ISC License"]),
    ("GPL-2.0", ["GNU General Public License, version 2", "GPL version 2", "GPLv2"]),
    ("GPL-3.0", ["GNU General Public License, version 3", "GPL version 3", "GPLv3"]),
    ("LGPL-2.1", ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"]),
    ("LGPL-3.0", ["GNU Lesser General Public License, version 3", "LGPLv3"]),
    ("AGPL-3.0", ["GNU Affero General Public License, version 3", "AGPLv3"]),
    ("MPL-2.0", ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"]),
    ("CC0-1.0", ["CC0 1.0", "Creative Commons Zero 1.0"]),
    *((f"CC-{kind}-{v}", [f"CC {kind} {v}", f"Creative Commons {kind} {v}"])
      for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for v in ("3.0", "4.0")),
]
# What stands before the name in such a sentence.
LEADS = ["", "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
         "This software is licensed under", "This project is licensed under", "This work is released under"]
