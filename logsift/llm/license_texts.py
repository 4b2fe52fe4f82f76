"""Wording of common licences and of the notices that name them, as their publishers recommend it.

The folder ``license_files`` holds the whole texts, without the advice on how
to apply them that follows some.
"""

from importlib.resources import files


def whole(name: str) -> str:
    """A licence's text from its first word to its last."""
    return files(__package__).joinpath("license_files", f"{name}.txt").read_text("utf-8")


LICENSES: dict[str, str] = {
    "MIT notice": "Released under the MIT License",
    "MIT licensed": "Licensed under the MIT License",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0 notice": "This work is licensed under the GNU Lesser General Public License, version 3",
    "LGPL-2.1 notice": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under the Creative Commons Attribution 4.0 International License",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details. You should have received a copy of the GNU General Public License along with this program.""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details. You should have received a copy of the GNU General Public License along with this program.""",
    "LGPL-3.0-or-later": """This library is free software: you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License
for more details. You should have received a copy of the GNU Lesser General Public License along with this library.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your
option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License
for more details. You should have received a copy of the GNU Lesser General Public License along with this library.""",
    "ISC": whole("ISC"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": whole("BSD-2-Clause"),
    "BSD-3-Clause": whole("BSD-3-Clause"),
} | {f"{name} text": whole(name) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")}

GPL, LGPL = "GNU General Public License", "GNU Lesser General Public License"
#: What a passage must hold word for word to count as the notice: the licence's name and version.
NAMED: dict[str, tuple[str, ...]] = {
    "MIT notice": ("MIT",),
    "MIT licensed": ("MIT",),
    "Apache-2.0 notice": ("Apache", "2.0"),
    "Apache-2.0": ("Apache", "2.0"),
    "GPL-3.0 notice": (GPL, "version 3"),
    "GPL-2.0 notice": (GPL, "version 2"),
    "GPL-3.0-or-later": (GPL, "version 3"),
    "GPL-2.0-or-later": (GPL, "version 2"),
    "LGPL-3.0 notice": (LGPL, "version 3"),
    "LGPL-2.1 notice": (LGPL, "version 2.1"),
    "LGPL-3.0-or-later": (LGPL, "version 3"),
    "LGPL-2.1-or-later": (LGPL, "version 2.1"),
    "CC-BY-4.0 notice": ("CC BY 4.0",),
    "CC-BY-SA-4.0 notice": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0 notice": ("CC BY-NC 4.0",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0",),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
}
