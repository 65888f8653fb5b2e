import time

from crmlens.llm.licences import _TRIGGER, COMMONS, GNU, RULES, SENTENCES, scan_licences, statements

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
    'files (the "Software"), to deal in the Software without restriction, including more.\n\nThe above copyright notice and this '
    "permission notice shall be included in all copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED "
    '"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, AND SO ON.'
)


def test_tables_are_whole():
    assert all(_TRIGGER.search(s) for s in SENTENCES.values())
    assert {s for _, rule in RULES for s in rule} <= set(SENTENCES)


def test_statements_in_odd_rows(spark):
    rows = [
        (1, "Some words Licensed under the Apache License, Version 2.0. More words."),
        (2, "Released### under$$$ the MIT License. Licensed under CC BY-NC 4.0.\nReleased under the MIT License."),
        (3, MIT), (4, None), (5, ""), (None, "Licensed under CC BY 4.0."), (6, "the license was read " * 9000),
        (7, ". ".join(MIT.split("\n\n")[::-1])),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = {(r.doc_id, r.licence, dict(rows)[r.doc_id][r.start : r.end][:12]) for r in scan_licences(docs).collect()}
    assert got == {
        (1, "Apache-2.0", "Licensed und"), (2, "MIT", "Released### "), (2, "CC-BY-NC-4.0", "Licensed und"),
        (2, "MIT", "Released und"), (3, "MIT", "Permission i"), (None, "CC-BY-4.0", "Licensed und"),
    }
    assert scan_licences(docs.limit(0)).count() == 0


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation.\n\n"
)
NOTICES = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with '
     "the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by "
     "applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", MIT), ("MIT", "Released under the MIT License."), ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", f"{BSD}3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and "
     'accompanying documentation covered by\nthis license (the "Software") to use'),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be liable.\n\n"
     "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
     "redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("(MIT OR Apache-2.0)", "# SPDX-License-Identifier: (MIT OR Apache-2.0)."),
    ("GPL-2.0-only WITH Classpath-exception-2.0", "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */"),
]
for name, (kind, version) in GNU.items():
    gnu, number, mark = f"GNU {kind.title()} Public License", version.replace(" ", "."), "," if version == "3" else ";"
    start = f"This program is free software{mark.replace(',', ':')} you can redistribute it and/or modify\nit under the terms of the {gnu}"
    published = "as published by\nthe Free Software Foundation"
    NOTICES += [
        (f"{name}-or-later", f"{start} {published}{mark} either version {number} of the License, or\n(at your option) any later version."),
        (f"{name}-or-later", f"{start} {published}{mark} either version {number}, or (at your option)\nany later version."),
        (f"{name}-only", f"{start} {published}{mark} version {number}."), (f"{name}-only", f"{start} version {number} {published}."),
        (f"{name}-or-later", f"Licensed under the {gnu}, version {number} or later."),
        (f"{name}-or-later", f"This work is licensed under the {gnu}, version {number} or later."),
        (f"{name}-only", f"Licensed under the {gnu}, version {number}."),
    ]
for terms, words in COMMONS.items():
    words = "-".join(words.split()).title()
    NOTICES += [
        (f"CC-{terms.upper()}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License."),
        (f"CC-{terms.upper()}-4.0", f"This work is licensed under CC {terms.upper()} 4.0."),
    ]


def test_everyday_statements():
    for licence, text in (
        ("MIT", "This project is licensed under the MIT License"), ("Apache-2.0", "Licensed under the Apache License 2.0"),
        ("CC-BY-3.0", "Licensed under CC BY 3.0"), ("MIT", "Words.\nMIT License\nWords."), ("Apache-2.0", "# Apache License, Version 2.0"),
        ("MIT", f"MIT License\n\n{MIT}"),
    ):
        assert [f[0] for f in statements(text)] == [licence], text
    assert statements("He holds a driving license\nThe MIT license office is closed") == []


def test_statements_one_after_the_other():
    """A two-clause text before a three-clause one: each keeps its own sentences."""
    three = next(n for licence, n in NOTICES if licence == "BSD-3-Clause")
    found = statements(f"{BSD}Some words.\n\n{three}")
    assert [(f[0], f[1] < len(BSD), f[2] <= len(BSD)) for f in found] == [("BSD-2-Clause", True, True), ("BSD-3-Clause", False, False)]


def test_many_statements_without_full_stops_take_linear_time():
    def seconds(count):
        text = "licensed under the apache license version 2 0 and " * count
        start = time.process_time()
        assert len(statements(text)) == count
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 12 * max(seconds(4_000), 0.02)


def test_every_rule_finds_its_notice():
    met = []
    for licence, notice in NOTICES:
        found = statements(f"Some words. {notice}\n\nOther words.")
        assert [f[0] for f in found] == [licence], notice
        met.append((licence, found[0][3]))
    for licence, rule in RULES:
        if (licence, rule) not in met:  # one-line statements: the sentence itself
            assert [f[0] for f in statements(". ".join(SENTENCES[s] for s in rule))] == [licence], rule
