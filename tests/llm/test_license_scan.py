import textwrap
from importlib.resources import files

import pytest

from scholarlake.llm.license_scan import license_scan

FOLDER = files("scholarlake.llm").joinpath("licenses")


def test_license_files_and_notices(documents):
    mit = FOLDER.joinpath("MIT.txt").read_text()
    changed = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 A. Person").replace(",", " ;").replace("SUBLICENSE", "sub-license")
    rows = [
        (1, mit),
        (2, changed),
        (3, "© 2019 Somebody\n" + mit.partition("\n")[2]),
        (4, mit.replace("free of charge", "for a fee")),
        (5, "Some words.\nLicensed under CC BY-NC 4.0.\nlicensed under  cc by nc 4.0\n"),
        (6, "This work is licensed under the GNU General Public Licence, version 3."),
        (7, "We talk about how a work is licensed under the MIT License."),
        (8, None),
        (9, ""),
        (10, "x " * 50_000 + "\nReleased under the MIT License."),
        (None, "Released under the MIT License."),
        (11, FOLDER.joinpath("BSD-3-Clause.txt").read_text()),
    ]
    docs = documents(rows).selectExpr("*", "1 as digest", "'x' as license", "2 as at")
    got = {(r.doc_id, r.license, r.whole_text) for r in license_scan(docs).collect()}
    assert got == {
        (1, "MIT", True),
        (2, "MIT", True),
        (3, "MIT", True),
        (5, "CC-BY-NC-4.0", False),
        (6, "GPL-3.0-only", True),
        (10, "MIT", False),
        (None, "MIT", True),
        (11, "BSD-3-Clause", True),
    }


KNOWN = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in FOLDER.iterdir()}


def found(documents, texts):
    """The licenses that each text is as a whole."""
    rows = license_scan(documents(list(enumerate(texts)))).where("whole_text").collect()
    return [{r.license for r in rows if r.doc_id == i} for i in range(len(texts))]


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only"]
    + ["LGPL-3.0-only", "MPL-1.1", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "GFDL-1.2-only", "GFDL-1.3-only"]
    + ["Artistic-1.0-Perl"],
)
def test_full_texts(documents, name):
    terms = KNOWN[name].partition("END OF TERMS AND CONDITIONS")[0]
    assert found(documents, [KNOWN[name], terms]) == [{name}, {name}]


def test_line_breaks_do_not_matter(documents):
    names, texts = [], []
    for name, text in KNOWN.items():
        for width in (*range(30, 110, 7), 10**6):
            names.append({name})
            texts.append(textwrap.fill(text, width, break_long_words=False, break_on_hyphens=False))
    assert found(documents, texts) == names


def test_only_copyright_statements_are_left_out(documents):
    """The people and years are made up for the test."""
    mit, bsd, isc = (KNOWN[n].partition("holders>\n")[2] for n in ("MIT", "BSD-3-Clause", "ISC"))
    texts = [
        "Copyright (c) 2020 A. Person " + " ".join(mit.split()),
        "Copyright (c) 2020, A. Person\nAll rights reserved.\n" + bsd,
        "Copyright 2019-2021 A. Person. All rights reserved.\nCopyright Other Person\n" + bsd,
        "# Copyright © 2020 A. Person\n#\n" + textwrap.indent(isc, "# "),
        "ISC License\n\n(c) 2020 A. Person\n" + isc,
        isc.replace("copyright notice and this permission notice", "permission notice"),
        "Copyright (c) 2020 A. Person\n\nYou must pay for each copy.\n\n" + mit,
    ]
    assert found(documents, texts) == [{"MIT"}, {"BSD-3-Clause"}, {"BSD-3-Clause"}, {"ISC"}, {"ISC"}, set(), set()]


def test_many_holders(documents):
    """Thirty made-up people under one mark, each on a line."""
    mit = KNOWN["MIT"].partition("holders>\n")[2]
    people = ",\n".join(f"Person {chr(65 + n % 26)}. Familyname of Town {n}" for n in range(30))
    other = "Copyright (c) 2020 A. Person " + "(c) 2020 words without a license " * 3000
    assert found(documents, [f"Copyright (c) 2020 {people}\n{mit}", other]) == [{"MIT"}, set()]


def test_empty_table(documents):
    assert license_scan(documents([])).count() == 0
