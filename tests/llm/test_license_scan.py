import random
import time

import pytest

from tests.llm.rows import ODD, documents
from tierline.llm.license_scan import Templates, _longest_increasing, align, scan_licenses
from tierline.llm.license_texts import LICENSES


def test_longest_increasing_run_has_the_best_length():
    pick = random.Random(8)
    for _ in range(200):
        values = pick.sample(range(50), pick.randrange(9))
        best = max(sum(1 << i & s > 0 for i in range(len(values))) for s in range(1 << len(values))
                   if (run := [v for i, v in enumerate(values) if s >> i & 1]) == sorted(run))
        chosen = [values[i] for i in _longest_increasing(values)]
        assert chosen == sorted(chosen) and len(chosen) == best


def test_alignment_pairs_equal_words_in_order():
    text, template = "a x b c d the end the".split(), "a b c y d the the".split()
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert len(pairs) == 6


def test_every_template_is_found_where_it_stands(spark):
    filler = "plain words about the weather and the software of the day. " * 5
    texts = [filler + text + "\n" + filler for _, text in LICENSES]
    texts += [filler, "MIT License " * 3, f"{LICENSES[0][1]} {filler} {LICENSES[0][1]}", LICENSES[4][1].replace("source code", "the code"), *ODD]
    rows = scan_licenses(documents(spark, texts)).collect()
    by_doc = {i: [r for r in rows if r.doc_id == i] for i in range(len(texts))}
    for i, (name, text) in enumerate(LICENSES):
        (r,) = by_doc[i]
        assert (r.license, r.coverage) == (name, 1.0)
        assert texts[i][r.start : r.end].rstrip(".") == text.rstrip(".")
    n = len(LICENSES)
    assert [len(by_doc[n + i]) for i in range(4 + len(ODD))] == [0, 0, 2, 1] + [0] * len(ODD)
    assert by_doc[n + 3][0].license == "BSD-2-Clause" and by_doc[n + 3][0].coverage < 1


@pytest.mark.parametrize("text, names", [
    ("Released under the BSD License.", []),
    ("Licensed under the Apache License.", []),
    ("The second book was released under the same license.", []),
    ("Released under an MIT-style license.", []),
    ("Licensed under CC 4.0.", []),
    ("Distributed under the MIT License.", ["MIT"]),
    ("Released under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Released under the MIT or Apache License.", ["MIT"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
    ("Licensed under the GPLv2+.", ["GPL-2.0-or-later"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    *((f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
       f"by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.", [name])
      for kind, version, name in (("General", "2", "GPL-2.0-or-later"), ("Lesser General", "2.1", "LGPL-2.1-or-later"), ("Affero General", "3", "AGPL-3.0-or-later"))),
])
def test_notices_that_differ_in_the_name(text, names):
    assert [name for name, *_ in Templates(LICENSES, 0.8).find(f"Some words before. {text} Some words after.")] == names


def test_other_versions_and_kinds_are_not_taken_for_the_template():
    known = Templates([("CC-BY-4.0", "Licensed under CC BY 4.0."), ("Own-1", "Licensed under the Own License.")], 0.8)
    for text in ("Licensed under CC BY 3.0.", "Licensed under CC BY-ND 4.0.", "Licensed under the Other License."):
        assert known.find(text) == []
    assert [name for name, *_ in known.find("Licensed under the Own License. Released under CC BY 4.0.")] == ["Own-1", "CC-BY-4.0"]


def test_many_repeated_notices_are_all_found_in_linear_time():
    began = time.monotonic()
    found = Templates(LICENSES, 0.8).find("Distributed under the MIT License. Some other words stand here. " * 20_000)
    assert [name for name, *_ in found] == ["MIT"] * 20_000 and time.monotonic() - began < 20
    assert all(a[3] < b[2] for a, b in zip(found, found[1:]))


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
