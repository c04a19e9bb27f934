"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A logistic regression over words and word pairs tells how likely a passage is a
licence notice, and of which families. It is trained on the notices below, each
shortened, altered, joined with others and set into ordinary text of the corpus.
How sure it may be is calibrated on altered notices that it has not seen. A
family that it names counts only if the passage also holds most of one of the
family's notices and, where that notice names the family, the name too. What is
worded like a notice but confirms no family is of unknown licence.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: How notices name each family, words joined by one space.
NAMES = {
    "AGPL": r"(?i:\b(affero general public licen[cs]e|agpl))",
    "Apache": r"(?i:\bapache (software )?(licen[cs]e|2))",
    "BSD": r"(?i:\bbsd\b)",
    "CC BY": r"(?i:\b(cc by|creative commons attribution)\b(?! (nc|sa|nd|non ?commercial|share ?alike|no ?deriv)))",
    "CC BY-NC": r"(?i:\b(cc by nc|creative commons attribution non ?commercial)\b(?! (sa|nd|share ?alike|no ?deriv)))",
    "CC BY-SA": r"(?i:\b(cc by sa|creative commons attribution share ?alike)\b)",
    "CC0": r"(?i:\bcc0\b)",
    "GPL": r"(?i:\b(gnu general public licen[cs]e|gpl))",
    "LGPL": r"(?i:\b((lesser|library) general public licen[cs]e|lgpl))",
    "MIT": r"\bMIT\b",
    "MPL": r"(?i:\b(mozilla public licen[cs]e|mpl)\b)",
}
#: Usual notices by licence family.
NOTICES = {
    "AGPL": [
        "licensed under the GNU Affero General Public License version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "GNU Affero General Public License",
        "AGPLv3",
    ],
    "Apache": [
        "licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "released under the Apache 2.0 license",
        "Apache License",
        "Apache 2.0",
    ],
    "BSD": [
        "released under the 3-Clause BSD License",
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "use of this source code is governed by a BSD-style license",
        "BSD License",
    ],
    "CC BY": [
        "licensed under CC BY 4.0",
        "this work is licensed under a Creative Commons Attribution 4.0 International License",
        "CC BY",
        "Creative Commons Attribution",
    ],
    "CC BY-NC": [
        "licensed under CC BY-NC 4.0",
        "this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC BY-SA": [
        "licensed under CC BY-SA 4.0",
        "this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC0": [
        "released under CC0 1.0 Universal",
        "to the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "CC0 1.0",
    ],
    "GPL": [
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "released under the GPLv3 license",
        "GNU General Public License",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "licensed under the GNU Lesser General Public License version 2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "GNU Lesser General Public License",
        "LGPL",
    ],
    "MIT": [
        "released under the MIT License",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "licensed under the MIT license",
        "MIT License",
        "licensed under MIT",
    ],
    "MPL": [
        "this source code form is subject to the terms of the Mozilla Public License, v. 2.0",
        "licensed under the Mozilla Public License version 2.0",
        "Mozilla Public License",
        "MPL 2.0",
    ],
}
#: Notices of no listed family; {} stands for a name.
UNLISTED = [
    "licensed under {}", "licensed under the {} License", "released under the {} Public License version 2.0", "distributed under the terms of the {} license",
    "this software is licensed under the {} License, version 1.1", "the code is available under the {} open source license",
    "permission to use, copy, modify and distribute this software for any purpose with or without fee is hereby granted",
]
#: Sentences that sound like notices but name no licence, among them those that follow a notice.
OTHER = [
    "a driving license is issued by the public office", "all rights reserved", "under the terms of the contract",
    "the license fee is free of charge for public schools", "copyright and related rights of the author",
    "version 2.0 of the software was released under a new name", "the work is subject to the following conditions",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "the software is provided as is, without warranty of any kind, express or implied",
    "she lost her license after the accident", "the fishing license is valid for one year", "the mayor renewed the license of the bar",
]
WORD = re.compile(r"[^\W_]+")
#: Lines without any word part paragraphs.
PARTING = re.compile(r"\n[\W_]*\n")
#: Words that are judged together, and the distance from one such window to the next.
WINDOW, STEP = 24, 8
#: Windows whose sums are held at once.
BLOCK = 8_192


def ngrams(text: str) -> set[tuple[str, ...]]:
    """Single words and pairs of neighbouring words, lower-cased."""
    words = [w.lower() for w in WORD.findall(text)]
    return {(w,) for w in words} | set(zip(words, words[1:]))


#: By licence: each notice, its n-grams, and whether it names the family.
TEMPLATES = {f: [(n, ngrams(n), bool(re.search(NAMES[f], " ".join(WORD.findall(n))))) for n in notices] for f, notices in NOTICES.items()}
TEMPLATES[UNKNOWN] = [(n, set().union(*map(ngrams, n.split("{}"))), False) for n in UNLISTED]


def closest_notice(family: str, passage: str) -> tuple[str | None, float]:
    """The family's notice of which the passage holds the largest share, and that share.

    Notices that name their family count only for passages that name it too.
    """
    own, named = ngrams(passage), family in NAMES and re.search(NAMES[family], passage) is not None
    shares = [(len(own & grams) / len(grams), len(grams), notice) for notice, grams, names in TEMPLATES[family] if named or not names]
    share, _, notice = max(shares, default=(0.0, 0, None))
    return notice, share


@dataclass
class LicenceModel:
    """Weights per word and word pair: the first column for any notice, then one per family."""

    families: list[str]
    words: dict[str, int]
    pairs: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def columns(self, words: list[str]) -> np.ndarray:
        """The weight rows of each word and of the pair that starts there; row 0 is for unknown ones."""
        get = self.words.get
        ids = np.array([get(w.lower(), 0) for w in words] + [0])
        return np.stack([ids[:-1], self.pairs[ids[:-1], ids[1:]]], axis=1)

    def chances(self, rows: np.ndarray, outputs: slice) -> np.ndarray:
        """For each window of words, given the weight rows of its words and pairs, the chance of each output."""
        starts = np.arange(0, max(len(rows) - WINDOW + STEP, 1), STEP)
        weights, out = self.weights[:, outputs], []
        for block in np.split(starts, range(BLOCK, len(starts), BLOCK)):
            part = weights[rows[block[0] : block[-1] + WINDOW]].sum(axis=1)
            sums = np.concatenate([np.zeros((1, part.shape[1])), np.cumsum(part, axis=0)])
            first = block - block[0]
            out.append(sums[np.minimum(first + WINDOW, len(part))] - sums[first])
        return _sigmoid(np.concatenate(out) + self.bias[outputs])

    def notices(self, paragraph: str, least_chance: float, least_share: float) -> dict[str, tuple[float, str | None, float]]:
        """Chance, closest notice and its share for each licence that the paragraph names."""
        words = WORD.findall(paragraph)
        if not words:
            return {}
        rows = self.columns(words)
        hits = np.flatnonzero(self.chances(rows, slice(0, 1)) >= least_chance)
        if not len(hits):
            return {}
        chances = self.chances(rows, slice(None))
        found: dict[str, tuple[float, str | None, float]] = {}
        # Windows that touch each other are one passage.
        for run in np.split(hits, np.flatnonzero(np.diff(hits) > WINDOW // STEP) + 1):
            passage = " ".join(words[run[0] * STEP : run[-1] * STEP + WINDOW])
            best = chances[run].max(axis=0)
            likely = {f: (float(c), *closest_notice(f, passage)) for f, c in zip(self.families, best[1:]) if c >= least_chance}
            confirmed = {f: row for f, row in likely.items() if row[2] >= least_share}
            for licence, row in (confirmed or {UNKNOWN: (float(best[0]), *closest_notice(UNKNOWN, passage))}).items():
                if row[2] >= least_share and (licence not in found or row[0] > found[licence][0]):
                    found[licence] = row
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def altered(notice: str, rng: random.Random, ordinary: list[str]) -> str:
    """A made-up variant of a notice: cut at the ends, words missing, ordinary text around it, one window long at most."""
    words = notice.split()
    if len(words) > 10:
        start = rng.randrange(len(words) // 3)
        words = words[start : len(words) - rng.randrange(len(words) // 3)]
    words = [w for w in words if len(words) < 8 or rng.random() > 0.08]
    lead = rng.choice(["", "", "This work is", "This project is", "The code is", "All files are", "Copyright 2020 the authors."]).split()
    around = rng.choice(ordinary).split() if ordinary and rng.random() < 0.7 else []
    room = max(WINDOW - len(words) - len(lead), 0)
    cut = rng.randrange(room + 1)
    return " ".join([*around[:cut], *lead, *words, *around[cut:room]])


def train(ordinary: list[str], variants: int = 60, seed: int = 3, steps: int = 600) -> LicenceModel:
    """Fit on altered notices and on ``ordinary`` passages that hold no notice; a fifth is kept for calibration."""
    rng = random.Random(seed)
    families = sorted(NOTICES)
    names = [w for t in ordinary[:200] for w in t.split()[:1]] + ["Eclipse", "Artistic", "Boost Software", "European Union", "Zlib"]
    rows: list[tuple[str, list[int]]] = []
    for k, family in enumerate(families):
        for notice in NOTICES[family]:
            rows += [(altered(notice, rng, ordinary), [0, k + 1]) for _ in range(variants)]
            for _ in range(variants // 4):
                other = rng.randrange(len(families))
                second = rng.choice([n for n in NOTICES[families[other]] if len(n.split()) < 8])
                rows.append((f"{notice} {rng.choice(['or', 'and', 'or the', 'and the'])} {second}", [0, k + 1, other + 1]))
    rows += [(altered(u.format(rng.choice(names)), rng, ordinary), [0]) for u in UNLISTED for _ in range(variants * 2)]
    rows += [(altered(o, rng, ordinary), []) for o in OTHER for _ in range(variants)] + [(t, []) for t in ordinary]
    known = {g for t in [*(n for f in families for n in NOTICES[f]), *UNLISTED, *OTHER] for g in ngrams(t)}
    words = {w: i + 1 for i, w in enumerate(sorted({w for g in known for w in g}))}
    pairs = np.zeros((len(words) + 1, len(words) + 1), dtype=np.int64)
    for i, (a, b) in enumerate(sorted(g for g in known if len(g) == 2)):
        pairs[words[a], words[b]] = len(words) + 1 + i
    model = LicenceModel(families, words, pairs, np.zeros((int(pairs.max()) + 1, len(families) + 1)), np.zeros(len(families) + 1))
    rng.shuffle(rows)
    x = np.zeros((len(rows), len(model.weights)), dtype=np.float32)
    y = np.zeros((len(rows), len(families) + 1), dtype=np.float32)
    for i, (text, labels) in enumerate(rows):
        np.add.at(x[i], model.columns(WORD.findall(text)), 1)
        y[i, labels] = 1
    x[:, 0] = 1  # unknown words weigh nothing; their column learns the bias
    held = len(rows) // 5
    weights, speed = np.zeros_like(model.weights, dtype=np.float32), np.zeros_like(model.weights, dtype=np.float32)
    for _ in range(steps):
        wrong = y[held:] - _sigmoid(x[held:] @ weights)
        speed = 0.9 * speed + x[held:].T @ wrong / len(wrong) - 1e-5 * weights
        weights += 0.3 * speed
    sums = x[:held] @ weights
    loss = {s: -np.log(np.abs(1 - y[:held] - _sigmoid(sums * s)) + 1e-12).mean() for s in np.geomspace(0.25, 4, 17)}
    weights = weights * min(loss, key=loss.get)
    model.bias, model.weights = weights[0].astype(float), np.r_[np.zeros((1, len(model.bias))), weights[1:]]
    return model


def find_licences(documents: DataFrame, sample: int = 5_000, least_chance: float = 0.5, least_share: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, licence, chance, notice, share) for each licence that a paragraph is a notice of.

    Paragraphs are parted by lines without words and numbered from 0; a notice may
    run over several lines, and a paragraph may hold several. A family is
    reported if its chance is at least ``least_chance`` and the passage holds at
    least ``least_share`` of one of its notices' words and word pairs. A notice
    that confirms no family is reported as ``unknown`` if it is worded like one of an
    unlisted licence.
    Null and empty texts have no notices; repeated rows are reported each. An
    empty table gives an empty result, and further columns are ignored. At most
    ``sample`` documents, drawn by a hash of their text, lend one passage each
    (24 words, 2,000 characters at most) as ordinary text for training; all
    whole texts are searched.
    """
    drawn = documents.select("text").filter("text is not null").select(F.xxhash64("text").alias("h"), F.split("text", r"\s+").alias("words"))
    start = (F.pmod("h", F.size("words")) + 1).cast("int")
    drawn = drawn.select("h", F.substring(F.array_join(F.slice("words", start, WINDOW), " "), 1, 2000).alias("passage"))
    ordinary = sorted({r["passage"] for r in drawn.distinct().orderBy("h").limit(sample).collect()})
    model = train([t for t in ordinary if not re.search(r"licen[cs]e|CC BY|CC0|GPL|\bMIT\b", t)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                for k, paragraph in enumerate(PARTING.split(text.as_py() or "")):
                    out += [(doc_id.as_py(), k, licence, *row) for licence, row in model.notices(paragraph, least_chance, least_share).items()]
            columns = zip(*out) if out else [[]] * 6
            types = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["doc_id", "paragraph", "licence", "chance", "notice", "share"])

    schema = "doc_id long, paragraph int, licence string, chance double, notice string, share double"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
