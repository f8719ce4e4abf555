"""Licence notices and their inheritance through directories."""

from __future__ import annotations

from tokendesk.llm import licenses

FILES = "path string, text string, license string"


def test_notices_and_nearest_directory(spark):
    apache = "# Licensed under the Apache License, Version 2.0 (the License);\n# you may not use this file except in compliance with the License.\n# You may obtain a copy of the License at\n# http://www.apache.org/licenses/LICENSE-2.0"
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/x.py", "code\n" * 500 + apache), ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/d.py", "print()"), ("a/y.py", None), ("a/bc/z.py", "no license is named here at all, whatever readers of this text may think"), ("a/y.py", None), (None, "x"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame([(*row, "x") for row in rows], FILES)).collect()
    assert {row["path"]: (row["license"], row["inherited_from"]) for row in got} == {
        "LICENSE": ("MIT", None), "a/x.py": ("Apache-2.0", None), "a/b/COPYING.txt": ("GPL-3.0", None),
        "a/b/c/d.py": ("GPL-3.0", "a/b"), "a/y.py": ("MIT", ""), "a/bc/z.py": ("MIT", ""),
    }
    assert len(got) == 6
    assert licenses.scan_licenses(spark.createDataFrame([], FILES)).count() == 0


GPL_HEADER = """#!/usr/bin/env python
# Copyright (C) 2019 Some Author
#
# This program is free software{mark} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{mark} either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <http://www.gnu.org/licenses/>.
import os
"""
BSD_TEXT = """Copyright (c) 2011, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
    * Redistributions of source code must retain the above copyright
      notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright
      notice, this list of conditions and the following disclaimer in the
      documentation and/or other materials provided with the distribution.
{names}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <COPYRIGHT HOLDER> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_NAMES = """    * Neither the name of the <organization> nor the
      names of its contributors may be used to endorse or promote products
      derived from this software without specific prior written permission.
"""
GPL_TEXT = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""
APACHE_TEXT = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document.
"""


def test_usual_headers_texts_and_tags(spark):
    """Notices as they stand in files, around made-up authors."""
    expected = {
        "gpl3.py": (GPL_HEADER.format(mark=":", version=3), "GPL-3.0"),
        "gpl2.py": (GPL_HEADER.format(mark=";", version=2), "GPL-2.0"),
        "lgpl.py": (GPL_HEADER.format(mark=";", version=2.1).replace("GNU General", "GNU Lesser General").replace("program", "library"), "LGPL-2.1"),
        "agpl.py": (GPL_HEADER.format(mark=":", version=3).replace("GNU General", "GNU Affero General"), "AGPL-3.0"),
        "bsd/LICENSE": (BSD_TEXT.format(names=BSD_NAMES), "BSD-3-Clause"),
        "bsd/x.c": ("int x;", "BSD-3-Clause"),
        "bsd2/LICENSE": (BSD_TEXT.format(names=""), "BSD-2-Clause"),
        "gpl/COPYING": (GPL_TEXT, "GPL-3.0"),
        "apache/LICENSE.txt": (APACHE_TEXT, "Apache-2.0"),
        "a.c": ("/* SPDX-License-Identifier: GPL-2.0-or-later */\nint a;", "GPL-2.0"),
        "b.rs": ("// SPDX-License-Identifier: MIT OR Apache-2.0\nfn b() {}", "MIT OR Apache-2.0"),
        "c.h": ("/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */", "GPL-2.0 WITH Linux-syscall-note"),
        "d.html": ("<!-- SPDX-License-Identifier: EUPL-1.2-->", "EUPL-1.2"),
        "e.txt": ("The license of this text is not known to anybody.", None),
    }
    files = spark.createDataFrame([(path, text, "x") for path, (text, _) in expected.items()], FILES)
    got = {row["path"]: row["license"] for row in licenses.scan_licenses(files).collect()}
    assert got == {path: name for path, (_, name) in expected.items()}
