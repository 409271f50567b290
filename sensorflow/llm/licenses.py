"""Licence statements in documents, found by a trained classifier of passages.

A multinomial logistic regression over hashed words and word pairs tells licence
families and ordinary text apart.  It is trained on variants of known
statements, and on lines of the corpus as the unknown class.  Held-out
lines set the probability that a licence needs.  It judges all words of every text, in windows
of several lengths.  What looks like a licence is then compared with the templates, wherever in a paragraph
it starts and however its lines are wrapped.  Licence identifiers are read as they stand.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import hashed_sample, map_rows

#: Statements by which works name their licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "You may not use this file except in compliance with the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD": ["Distributed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL": ["Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSL": ["Distributed under the Boost Software License, Version 1.0."],
    "BUSL": ["Licensed under the Business Source License 1.1."],
    "CC-BY": ["Licensed under CC BY 4.0."], "CC-BY-SA": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0."], "CC-BY-NC": ["Licensed under CC BY-NC 4.0."],
    "GPL": ["GNU General Public License Version 3, 29 June 2007", "GNU General Public License Version 2, June 1991"],
    "LGPL": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "reserved": ["All rights reserved.", "No part of this publication may be reproduced without prior written permission"],
}
for _family, _name in {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}.items():
    TEMPLATES[_family] += [f"This work is licensed under the GNU {_name} Public License, version 3.",
                           "This program is free software: you can redistribute it and/or modify it under the terms of the "
                           f"GNU {_name} Public License"]
for _family, _name in {"CC-BY": "", "CC-BY-SA": "-ShareAlike", "CC-BY-ND": "-NoDerivatives", "CC-BY-NC": "-NonCommercial"}.items():
    TEMPLATES[_family].append(f"This work is licensed under a Creative Commons Attribution{_name} 4.0 International License.")
#: Families by the start of an SPDX identifier; the longest that fits counts.
IDENTIFIERS = {"Apache-": "Apache-2.0", "MIT": "MIT", "ISC": "ISC", "BSD-": "BSD", "0BSD": "BSD", "MPL-": "MPL", "BSL-": "BSL",
               "BUSL-": "BUSL", "GPL-": "GPL", "LGPL-": "LGPL", "AGPL-": "AGPL", "CC-BY-": "CC-BY", "CC-BY-SA-": "CC-BY-SA",
               "CC-BY-ND-": "CC-BY-ND", "CC-BY-NC-": "CC-BY-NC"}
_IDENTIFIED = re.compile(r"(?:SPDX-License-Identifier|^[^\w\n]*Licen[sc]e)[ \t]*:[ \t]*([^\n]*)", re.I | re.M)
_IDENTIFIER = re.compile(r"(?!(?:AND|OR)\b)(?:WITH\s+)?[\w.+-]*[\w+]")
#: Words that turn a statement into its opposite, inside it or just before.
NEGATIONS = {"not", "never", "no", "without", "isn", "aren"}
UNKNOWN = "unknown"
#: Words in the windows that the classifier judges.
WINDOWS, WORDS_AT_A_TIME = (4, 8, 16), 1 << 16
#: Variants made of each template, and corpus paragraphs used for training and for calibration.
VARIANTS, PARAGRAPHS = 40, 4000
BUCKETS = 1 << 13
#: Least probability of a licence, and least share of a template's word pairs.
MIN_PROBABILITY, MIN_SHARE = 0.5, 0.6
#: Share of ordinary held-out paragraphs that may pass for a licence before the comparison with templates.
MISTAKEN = 0.01
_WORD = re.compile(r"\w+|\n")
_MIX = 0x9E3779B1


def _features(words: Sequence[str]) -> np.ndarray:
    """Buckets of the words, then of the pairs of neighbours."""
    one = np.fromiter(map(_hash, words), np.int64, len(words))
    return np.concatenate([one, one[:-1] * _MIX + one[1:]]) % BUCKETS


def _hash(word: str) -> int:
    return crc32(word.encode()) >> 1


def _pairs(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def _vector(text: str):
    found, counts = np.unique(_features(_WORD.findall(text.lower())), return_counts=True)
    return Vectors.sparse(BUCKETS, found, counts / max(1, counts.sum()))


def _likeness(text: str, templates: Sequence[str]) -> float:
    """The largest share of a template's word pairs that a text has."""
    found = _pairs(text)
    return max(len(found & p) / len(p) for p in map(_pairs, templates))


@dataclass(frozen=True)
class LicenseModel:
    """Weights by class and bucket, and the probability that a family needs."""

    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    limit: float

    def chances(self, text: str) -> dict[str, float]:
        """The probability of each class for a paragraph."""
        buckets = _features(_WORD.findall(text.lower()))
        margins = self.bias + (self.weights[:, buckets].mean(1) if len(buckets) else 0)
        chances = np.exp(margins - margins.max())
        return dict(zip(self.classes, (chances / chances.sum()).tolist()))

    def suspects(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Words in a window that is more likely a licence than ordinary text; words and pairs are given by hash."""
        found = np.zeros(len(words) + 1, np.int64)
        weights = np.ascontiguousarray(self.weights.T)
        for base in range(0, len(words), WORDS_AT_A_TIME):
            one = weights[words[base:base + WORDS_AT_A_TIME + WINDOWS[-1]] % BUCKETS]
            two = weights[pairs[base:base + len(one) - 1] % BUCKETS]
            one, two = (np.concatenate([np.zeros((1, len(self.bias))), np.cumsum(x, 0)]) for x in (one, two))
            for size in sorted({min(w, len(one) - 1) for w in WINDOWS}):
                margins = self.bias + (one[size:] - one[:-size] + two[size - 1:] - two[:len(two) - size + 1]) / (2 * size - 1)
                first = base + np.flatnonzero(margins[:, 1:].max(1) > margins[:, 0])
                np.add.at(found, first, 1)
                np.add.at(found, first + size, -1)
        return np.cumsum(found[:-1]) > 0


def _variants(text: str, rng: random.Random, extra: Sequence[str]) -> list[str]:
    """A template, and copies with a word left out or other words around it."""
    out = [text]
    for _ in range(VARIANTS - 1):
        words = text.split()
        if len(words) > 4 and rng.random() < 0.5:
            del words[rng.randrange(len(words))]
        around = [rng.choice(extra) for _ in range(rng.randint(0, 6))]
        cut = rng.randint(0, len(around))
        out.append(" ".join([*around[:cut], *words, *around[cut:]]))
    return out


def train(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> LicenseModel:
    """Fit the classifier on template variants and on about 4000 paragraphs of the corpus, chosen by hash."""
    lines = (hashed_sample(docs.select("doc_id", "text"), PARAGRAPHS, "doc_id")
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("length(line) between 1 and 2000"))
    lines = hashed_sample(lines, PARAGRAPHS, "at", "doc_id").limit(2 * PARAGRAPHS)
    known = [t for family in templates.values() for t in family]
    plain = [r.line for r in lines.collect() if _likeness(r.line, known) < MIN_SHARE / 2] or ["text"]
    rng = random.Random(1)
    extra = ["Copyright", "2019", "2024", "the", "authors", "See", "LICENSE", *" ".join(plain[:50]).split()[:200]]
    classes = (UNKNOWN, *templates)
    rows = [(0.0, _vector(t)) for t in plain[::2]]
    rows += [(float(i), _vector(v)) for i, family in enumerate(templates.values(), 1) for t in family for v in _variants(t, rng, extra)]
    frame = docs.sparkSession.createDataFrame(rows, ["label", "features"]).coalesce(1).persist()
    try:
        fit = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(frame)
    finally:
        frame.unpersist()
    model = LicenseModel(classes, fit.coefficientMatrix.toArray(), fit.interceptVector.toArray(), 0.0)
    wrong = [1 - model.chances(line)[UNKNOWN] for line in plain[1::2]]
    limit = float(np.quantile(wrong, 1 - MISTAKEN)) if wrong else 0.0
    return LicenseModel(classes, model.weights, model.bias, max(MIN_PROBABILITY, limit))


def _passages(hits: Sequence[tuple[int, int]], line: np.ndarray, part: np.ndarray, count: int, longest: int) -> set[tuple]:
    """Stretches of words with enough of a template's ``count`` word pairs: share (negative), length, first word and end.

    ``hits`` are the places of its pairs.  A stretch lies in one paragraph (``part``), and
    is at most ``longest`` words long or else a whole line.
    """
    if len({pair for _, pair in hits}) < MIN_SHARE * count:
        return set()
    out, lines = set(), {}
    for i, (first, pair) in enumerate(hits):
        if line[first] == line[first + 1]:
            lines.setdefault(int(line[first]), set()).add(pair)
        seen, end = set(), first
        for at, other in hits[i:i + longest]:
            if at + 2 > first + longest or part[at] != part[first]:
                break
            if other not in seen:
                seen.add(other)
                end = at + 2
        if len(seen) >= MIN_SHARE * count:
            out.add((-len(seen) / count, end - first, first, end))
    for number, seen in lines.items():
        if len(seen) >= MIN_SHARE * count:
            first, end = np.searchsorted(line, [number, number + 1]).tolist()
            out.add((-len(seen) / count, end - first, first, end))
    return out


def _closest(found: set, by_family: dict[str, list], chances: dict[str, float]) -> tuple[float, str, set]:
    """Likeness and family of the template closest to a passage's word pairs, and the negations that belong to it."""
    best = max(((len(found & pairs) / len(pairs), chances[family], family, i) for family, all_ in by_family.items()
                for i, (pairs, _) in enumerate(all_)))
    return best[0], best[2], by_family[best[2]][best[3]][1]


def identified(text: str) -> list[tuple[int, str]]:
    """Line and family of each licence identifier; those of no known family are left out."""
    out, line, at = [], 1, 0
    for found in _IDENTIFIED.finditer(text):
        line, at = line + text.count("\n", at, found.start(1)), found.start(1)
        for name in _IDENTIFIER.findall(found[1]):
            fits = [i for i in IDENTIFIERS if name == i or i[-1] == "-" and name.startswith(i)]
            if fits:
                out.append((line, IDENTIFIERS[max(fits, key=len)]))
    return out


def find_licenses(docs: DataFrame, model: LicenseModel, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licence statements, one row for each, also if it is wrapped over lines or stands inside a long paragraph.

    Returns ``doc_id``, ``line`` (from 1, where the statement starts), ``family``,
    ``probability`` and ``likeness``, the share of the closest template's word pairs.
    Statements that are denied ("not licensed under") do not count.  Of families with equal likeness the more probable one is named.
    Identifiers (``SPDX-License-Identifier: MIT``) count with probability and likeness 1, each in its own row.
    Lines without words end a paragraph and with it a statement.  Texts may have any length.  Null and empty texts
    have no statements; repeated rows and null ids are searched like others.
    """
    known = [_WORD.findall(t.lower()) for family in templates.values() for t in family]
    by_family = {family: [(_pairs(t), NEGATIONS.intersection(_WORD.findall(t.lower()))) for t in texts] for family, texts in templates.items()}

    def start() -> Callable:
        hashed: dict[str, int] = {}
        owners: dict[int, list[int]] = {}
        for i, words in enumerate(known):
            for one, two in set(zip(words, words[1:])):
                owners.setdefault(_hash(one) * _MIX + _hash(two), []).append(i)
        counts = [len(set(zip(words, words[1:]))) for words in known]
        likely = np.zeros(BUCKETS, bool)
        likely[[pair % BUCKETS for pair in owners]] = True

        def each(key, text):
            words = _WORD.findall((text or "").lower())
            if not words:
                return []
            out = [(key, line, family, 1.0, 1.0) for line, family in identified(text)]
            stated = {line for _, line, *_ in out}
            if len(hashed) > 500_000:
                hashed.clear()
            for w in set(words).difference(hashed):
                hashed[w] = _hash(w)
            one = np.fromiter(map(hashed.__getitem__, words), np.int64, len(words))
            stop = one == _hash("\n")
            inner = np.flatnonzero(~stop)
            line, one = np.cumsum(stop)[inner], one[inner]
            pairs = one[:-1] * _MIX + one[1:]
            breaks = np.diff(line) > 1
            at = np.flatnonzero(likely[pairs % BUCKETS] & ~breaks & model.suspects(one, pairs)[:-1])
            hits: dict[int, list[tuple[int, int]]] = {}
            for place, pair in zip(at.tolist(), pairs[at].tolist()):
                for i in owners.get(pair, ()):
                    hits.setdefault(i, []).append((place, pair))
            part = np.concatenate([[0], np.cumsum(breaks)])
            passages = set().union(*(_passages(found, line, part, counts[i], 2 * len(known[i])) for i, found in hits.items()))
            taken = np.isin(line + 1, list(stated))
            for _, _, first, end in sorted(passages):
                if taken[first:end].any():
                    continue
                passage = [words[i] for i in inner[first:end].tolist()]
                found = set(zip(passage, passage[1:]))
                likeness, family, denied = _closest(found, by_family, chances := model.chances(" ".join(passage)))
                chance = 1 - chances[UNKNOWN]
                if chance < model.limit or likeness < MIN_SHARE:
                    continue
                taken[first:end] = True
                before = words[inner[first - 1]] if first and not breaks[first - 1] else ""
                if not NEGATIONS.intersection([before, *passage]) - denied:
                    out.append((key, int(line[first]) + 1, family, chance, likeness))
            return sorted(out, key=lambda row: row[1])

        return each

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, line long, family string, probability double, likeness double")


def licenses_query(spark: SparkSession, folder: str) -> DataFrame:
    """All licence statements in the documents."""
    docs = read_table(spark, folder, "documents")
    return find_licenses(docs, train(docs))
