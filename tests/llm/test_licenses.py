"""Licence statements in made-up documents."""

import pytest

from quarry.llm import licenses


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(spark)


def test_statements_in_context(spark, model):
    prose = "The public may see the terms of the general agreement. He worked under it for years.\n"
    cases = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "NOTE - released under the MIT license!": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "All rights reserved.": "unknown",
        "Licensed under the Eclipse Public License.": "unknown",
        "A license to drive is not a license to speed.": "none",
        "": "none",
    }
    rows = [(i, prose * 3 + text + "\n" + prose, want, "clash") for i, (text, want) in enumerate(cases.items())]
    rows += [(100, None, "none", "clash"), (101, "Released under the GPL.\nReleased under the GPL.", "GPL", "clash"), (101, "Released under the GPL.", "GPL", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, want string, license string")
    got = licenses.license_scan(docs, model).collect()
    assert sorted((r.doc_id, r.license) for r in got) == sorted((i, want) for i, _, want, _ in rows)
    assert {s.paragraph for r in got if r.doc_id < 6 for s in r.statements} == {3}
    assert licenses.license_scan(docs.limit(0), model).count() == 0


def test_notices_wrapped_over_lines(spark, model):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\n"
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software."
    )
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    gpl = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version."
    )
    texts = {1: mit, 2: bsd, 3: gpl, 4: f"A title\n\n{mit}\n\nThe text.", 5: gpl.replace("# ", "").replace("\n", "\r\n")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.license_scan(docs, model).collect()}
    assert got == {1: "MIT", 2: "BSD", 3: "GPL", 4: "MIT", 5: "GPL"}


def test_prefilter_loses_no_candidate():
    rare = set(licenses.rare_words())
    for texts in licenses.STATEMENTS.values():
        for text in texts:
            words = sorted(set(licenses._words(text)), key=lambda w: w in rare)
            least = -(-len(words) * licenses.MIN_CONTAINED // 1)
            assert rare & set(words[: int(least)]), text
