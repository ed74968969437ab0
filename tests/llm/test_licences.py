"""Licence notices among other paragraphs."""

from eventlake.llm import licences


def test_families(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    model = licences.fit_licences(docs)
    rows = [(1, "some text\nReleased under the MIT License."), (2, None), (3, ""), (None, "no notice at all"),
            (4, "x\n\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
            (5, "This dataset is distributed under a proprietary license agreement."), (4, "Copyright law is old.")]
    got = {(r["doc_id"], r["paragraph"]): (r["family"], r["confirmed"])
           for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1, 1] == ("mit", True) and got[4, 2] == ("gpl", True)
    assert got[5, 0] == ("unknown", False)
    assert {k for k in got} <= {(1, 1), (4, 2), (5, 0), (4, 0)}
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_notices_without_the_word_licence(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    # Made-up documents: the notice is the last line of each.
    notices = {"All rights reserved.": "unknown", "GPL-3.0": "gpl", "CC BY-SA 4.0": "cc", "MIT-Lizenz": "mit"}
    ordinary = ["They went home.", "He asked for permission to speak.", "42", "}", "Er kam mit dem Rad.", "..."]
    rows = [(i, f"some text\n{x}") for i, x in enumerate([*notices, *ordinary])]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"),
                                   licences.fit_licences(docs)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {
        (i, 1, family) for i, family in enumerate(notices.values())}


def test_notices_that_the_fit_never_saw(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    # Made-up notices and ordinary text; the MIT notice is wrapped over lines, as in source files.
    notices = {
        "Code is covered by the Apache licence": "apache", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "The library is released under GNU LGPL version 3": "lgpl", "Dieses Werk steht unter der GPL-3.0": "gpl",
        "// Use of this code is governed by the MIT license that can be found in the LICENSE file.": "mit",
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files (the \"Software\"), to deal\n"
        "# in the Software without restriction, including without limitation the rights\n"
        "# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell": "mit",
        "(c) 2017 Some Company Inc. All rights reserved.": "unknown"}
    ordinary = ["The MIT campus is open to the general public.", "He studied at MIT and moved to Paris.",
                "Apache tribes lived in the south.", "Her driving license expired in June.", "GNU",
                "They granted him permission to stay.", "All the rights of the citizens were restored."]
    seen = {text for _, text, held in licences._examples() if not held}
    assert not seen & {*notices, *ordinary}
    rows = spark.createDataFrame(list(enumerate([*notices, *ordinary])), "doc_id long, text string")
    found = licences.find_licences(rows, licences.fit_licences(docs)).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {
        (i, 0, family) for i, family in enumerate(notices.values())}
