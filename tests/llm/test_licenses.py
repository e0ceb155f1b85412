"""Licence notices in made-up texts."""

from __future__ import annotations

from frames import documents, prose, rows_by

from farecrest.llm.licenses import recognise_licenses

MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files.
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""


def test_notices(spark):
    texts = [None, "", prose(1, 500), prose(2, 50) + "\nLicensed under the Apache License, Version 2.0.\n" + prose(3, 50),
             MIT, "Released under the MIT License. This work is licensed under CC BY-NC 4.0.",
             "The above copyright notice and this permission notice shall be included in all copies.",
             "This library is free software: you can redistribute it under the terms of the GNU Lesser General Public "
             "License, version 3.", "My driving license expired. No permission!", "licensed under the apache license version 2.0 " * 3000]
    got = rows_by(recognise_licenses(documents(spark, texts)), "doc_id")
    assert [got[i].licenses for i in range(9)] == [
        [], [], [], ["Apache-2.0"], ["MIT"], ["MIT", "CC-BY-NC-4.0"], [], ["LGPL-3.0"], []]
    assert got[4].sentences == ["mit_grant", "mit_notice"] and got[4].left_over == []
    assert got[6].left_over == ["mit_notice"]
    assert recognise_licenses(documents(spark, [])).collect() == []


def test_reserved_rights(spark):
    texts = ["All rights reserved.", prose(1, 40) + "\nCopyright 2020 Example Ltd. All rights reserved.\n" + prose(2, 40),
             "# (c) 2020 Example Ltd, all rights\n# reserved.", "We reserved a table. Rights matter."]
    got = rows_by(recognise_licenses(documents(spark, texts)), "doc_id")
    assert [got[i].left_over for i in range(4)] == [["reserved"], ["copyright", "reserved"], ["reserved"], []]
    assert all(r.licenses == [] for r in got.values())


NOTICES = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
    "You can redistribute it under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation; either version 2.1 of the License, or any later version.": "LGPL-2.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0.": "CC-BY-NC-SA-4.0",
    "Text is available under CC BY-SA 4.0": "CC-BY-SA-4.0", "Released under CC0 1.0 Universal.": "CC0-1.0",
    "ISC License": "ISC", "Released under the Unlicense.": "Unlicense", "Distributed under the BSD license.": "BSD",
    "License: zlib": "Zlib", "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "Available under the Eclipse Public License 2.0": "EPL-2.0", "Licensed under the EUPL v1.2": "EUPL-1.2",
    "Licence: Artistic License 2.0": "Artistic-2.0", "Released under GPLv3.": "GPL-3.0", "Licensed under AGPL-3.0-only": "AGPL-3.0",
    "Released under the 2-clause BSD license": "BSD-2-Clause", "This font is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
    "Covered by the terms of the CDDL 1.0": "CDDL-1.0", "Released under the PostgreSQL License": "PostgreSQL",
    "Data is available under the Open Database License 1.0": "ODbL-1.0", "Licensed under the Microsoft Public License": "MS-PL",
    "Published under the GNU Free Documentation License, Version 1.3": "GFDL-1.3", "License: WTFPL": "WTFPL",
    "Licensed under the Python Software Foundation License version 2": "Python-2.0", "SPDX-License-Identifier: 0BSD": "0BSD",
}


def test_common_notices(spark):
    """Each alone and between other text; the wording of notices is public and fixed."""
    texts = [*NOTICES, *(f"{prose(i, 30)}\n\n{notice}\n\n{prose(i + 1, 30)}" for i, notice in enumerate(NOTICES))]
    got = rows_by(recognise_licenses(documents(spark, texts)), "doc_id")
    wrong = {texts[i][-60:]: got[i].licenses for i in got if got[i].licenses != [list(NOTICES.values())[i % len(NOTICES)]]}
    assert wrong == {}


def test_other_mentions_are_no_notices(spark):
    texts = ["She studied at MIT under a famous teacher.", "Apache 2 helicopters flew over.", "The artistic director lost his driving license.",
             "Either version 2 or 3 will do.", "Under the bridge. Python is a snake."]
    assert all(r.licenses == [] for r in recognise_licenses(documents(spark, texts)).collect())
