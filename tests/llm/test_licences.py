"""Licence notices in documents made up for the tests."""

from __future__ import annotations

import random

import pytest

from scanfold.llm import licenses

BSD = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
CASES = {
    "Licensed under the Eclipse Public License 2.0": {"unknown"},
    "MIT License or the Apache License": {"MIT", "Apache"},
    "Licensed under MIT or Apache 2.0": {"MIT", "Apache"},
    BSD: {"BSD"},
    "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": {"LGPL"},
    "This work is licensed under CC BY-NC-SA 4.0": {"unknown"},
    "The fishing license is valid for a year and the bar lost its own.": set(),
    "The software is provided as is, without warranty of any kind": set(),
    "mit der Bahn": set(),
}


def filler(n: int, rng: random.Random) -> str:
    return " ".join(rng.choice(["the", "of", "river", "old", "und", "with", "mit", "house", "walked", "2"]) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(5)
    return licenses.train([filler(24, rng) for _ in range(400)])


@pytest.mark.parametrize("text", CASES)
def test_every_licence_of_a_paragraph_is_named(model, text):
    assert model.notices(text, 0.5, 0.6).keys() == CASES[text]


def test_notices_inside_long_paragraphs_are_found(model):
    rng = random.Random(6)
    for family, notices in licenses.NOTICES.items():
        for notice in notices:
            if len(notice.split()) > 4:
                found = model.notices(f"{filler(rng.randrange(300), rng)}. {notice}. {filler(rng.randrange(300), rng)}", 0.5, 0.6)
                assert found.keys() == {family}, notice


def test_windows_of_very_long_texts_join_up(model, monkeypatch):
    rows = model.columns(f"{filler(500, random.Random(7))} {BSD} {filler(90, random.Random(8))}".split())
    whole = model.chances(rows, slice(None))
    monkeypatch.setattr(licenses, "BLOCK", 3)
    assert abs(model.chances(rows, slice(None)) - whole).max() < 1e-9


def test_documents_with_gaps_and_repeats(spark):
    text = f"One.\nTwo.\n \n{BSD}\n#\nReleased under the MIT License.\nReleased under the MIT License."
    rows = [(1, text, "x"), (1, text, "x"), (None, "Licensed under the MIT License", None), (3, None, "x"), (4, "", "x"), (5, "\n \n", "x")]
    found = licenses.find_licences(spark.createDataFrame(rows, "doc_id long, text string, licence string")).collect()
    assert sorted((r.doc_id or 0, r.paragraph, r.licence) for r in found) == [(0, 0, "MIT"), (1, 1, "BSD"), (1, 1, "BSD"), (1, 2, "MIT"), (1, 2, "MIT")]
