"""Whole licence files, with and without titles."""

from __future__ import annotations

from rallyline.llm import licenses
from rallyline.llm.license_texts import TEXTS, full_texts


def test_whole_licence_files(spark):
    bsd = f"{{}}\n\nCopyright (c) 2031, Someone\n\n{TEXTS['BSD-2-Clause']}"
    files = [*full_texts(), *[("BSD-2-Clause", bsd.format(t)) for t in ("BSD 2-Clause License", "The 2-Clause BSD License")]]
    files.append(("MIT", "Released under the\nMIT License"))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(files)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for i, (name, _) in enumerate(files):
        assert name in found[i].licenses and found[i].whole_text, name
