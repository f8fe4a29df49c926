"""Licences found in texts with wrapped, commented and interrupted notices."""

from slicecast.llm.license_scan import RESERVED, SENTENCES, find_licences, scan_licences, with_commercial_use


def test_single_sentences_and_rules():
    assert [x[0] for x in find_licences("Some prose.\nReleased under the MIT License.\nMore prose")] == ["MIT"]
    assert [x[0] for x in find_licences("no full stop here\nLicensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.")] == ["CC-BY-NC-4.0", "Apache-2.0"]
    assert find_licences("The MIT License was discussed. Nothing is licensed here.") == []
    bsd = [SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    assert [x[0] for x in find_licences("\n * ".join(" ".join(bsd).split()))] == ["BSD-3-Clause"]
    assert find_licences("# " + "\n# ".join(bsd)) == [("BSD-3-Clause", 0, 3)]
    assert find_licences(" ".join(bsd[:3])) == [("BSD-2-Clause", 0, 2)]
    wrapped = SENTENCES["mit-grant"].replace(" of ", "\n// of ") + "\n\nAn inserted line.\n\n" + SENTENCES["mit-notice"].upper()
    assert find_licences(wrapped) == [("MIT", 0, 2)]
    assert [x[0] for x in find_licences(SENTENCES["gpl2-free"] + "\n" + SENTENCES["gpl-hope"])] == ["GPL-2.0-or-later"]


def test_gnu_notices_are_told_by_licence_and_version():
    notice = "This {} is free software{} you can redistribute it and/or\n# modify it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version."
    for work, name, version, licence in [("program", "General", "2", "GPL-2.0"), ("program", "General", "3", "GPL-3.0"), ("library", "Lesser General", "2.1", "LGPL-2.1"),
                                         ("program", "Lesser General", "3", "LGPL-3.0"), ("program", "Affero General", "3", "AGPL-3.0")]:
        for first, second in [(":", ","), (";", ";"), (",", ";")]:
            text = "# Copyright 2020 A. Writer.\n# " + notice.format(work, first, name, second, version) + "\n#\n# " + SENTENCES["gpl-hope"]
            assert [x[0] for x in find_licences(text)] == [licence + "-or-later"], text
    assert find_licences("This program is free software: nobody pays for it.") == []
    assert [x[0] for x in find_licences("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.")] == ["GPL-2.0-only"]


def test_names_are_filled_in():
    start = " ".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    for owner in ("Neither the name of Example Inc. nor the names of its contributors may", "Neither the name of the University of Example nor the\n * names of its contributors may",
                  "The name of the author may not", "Neither the name of Example, Ltd. & Co. nor the names of its contributors may"):
        text = f"Copyright (c) 2020, Example Inc. All rights reserved.\n\n{start}\n\n3. {owner} be used to endorse or promote products derived from this software without specific prior written permission."
        assert [x[0] for x in find_licences(text)] == ["BSD-3-Clause"], owner


def test_opening_lines_of_whole_licences():
    for licence, text in {
        "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n1. Definitions.\n\n\"License\" shall mean the terms and conditions for use, reproduction,\nand distribution as defined by Sections 1 through 9 of this document.\n",
        "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble\n\n  The GNU General Public License is a free, copyleft license for\nsoftware and other kinds of works.\n",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, commercial or non-commercial, and by any\nmeans.\n",
    }.items():
        assert [x[0] for x in find_licences(text)] == [licence]


def test_commercial_use(spark):
    texts = {
        "No licence at all.": ([], None), "": ([], None), "All rights reserved.": ([RESERVED], False), "Copyright 2020 A. Writer. All rights reserved.\n\n" + SENTENCES["mit-grant"]: (["MIT"], True),
        "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA-4.0"], False), "Licensed under CC BY-NC-ND 4.0.": (["CC-BY-NC-ND-4.0"], False), "Released under CC0 1.0.": (["CC0-1.0"], True),
        "Released under the MIT License.": (["MIT"], True), "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": (["MIT", "CC-BY-NC-4.0"], False),
        "This work is licensed under the GNU General Public License, version 3.": (["GPL-3.0-only"], True),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ([x.licence for x in r.licences], r.commercial_use) for r in with_commercial_use(scan_licences(docs)).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_table(spark):
    rows = [(1, None), (2, ""), (None, "Licensed under CC BY 4.0."), (2, "x " * 50_000 + ". Licensed under CC BY 4.0.")]
    got = scan_licences(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licences string")).collect()
    assert sorted((r.doc_id or 0, [x.licence for x in r.licences]) for r in got) == [(0, ["CC-BY-4.0"]), (1, []), (2, []), (2, ["CC-BY-4.0"])]
