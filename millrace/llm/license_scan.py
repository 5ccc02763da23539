"""Licence notices in documents: exact phrases, and blocks of text that contain most words of a notice.

The second part is a set-similarity join of text blocks with notice templates. The
blocks are all windows of about a template's length, across line ends, so a
wrapped notice is found like any other, and words scattered over a page are not.
Words are ordered by how often the corpus has them, rarest first. A window that
holds enough of a template must hold one of its rarest words, so only places
around such a word are looked at (the prefix filter), and only if enough of the
template's other words are near (the positional filter); windows much longer than the
template don't count (the length filter). All others are compared in full.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.fingerprints import ALPHANUMERIC, Texts, covered, owners, text_chunks
from millrace.llm.storage import read_table

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Usual notices of common licences, and the paragraphs of their texts that grant the rights.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("apache-2", "licensed under the apache license version 2 0"),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http "
        "www apache org licenses license 2 0",
    ),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    (
        "gpl-3",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation either version 3 of the license or at your option any later version",
    ),
    (
        "gpl-2",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation either version 2 of the license or at your option any later version",
    ),
    (
        "lgpl",
        "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the "
        "free software foundation",
    ),
    ("agpl-3", "under the terms of the gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "bsd-3",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
)
# Share of a template's distinct words that a window must hold, and the window's length in templates.
CONTAINMENT = 0.9
STRETCH = 1.1


class Template(NamedTuple):
    label: str
    words: np.ndarray  # distinct, as places in the vocabulary
    numbers: np.ndarray  # those that are numbers, which tell versions apart
    width: int  # words of a window


class Notices(NamedTuple):
    """Phrases and templates as places in one sorted vocabulary of word fingerprints."""

    vocabulary: np.ndarray
    phrases: list[tuple[str, np.ndarray]]
    templates: list[Template]


def notices(phrases: dict[str, str], templates: tuple[tuple[str, str], ...]) -> Notices:
    texts = Texts(pa.array([*phrases, *(text for _, text in templates)], pa.string()), lower=True)
    starts, ends, bounds = texts.spans(ALPHANUMERIC)
    vocabulary, codes = np.unique(texts.hasher()(starts, ends), return_inverse=True)
    numeric = np.array([bytes(texts.data[a:b]).isdigit() for a, b in zip(starts, ends)], bool)
    parts = [(codes[a:b], numeric[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    known = [
        Template(label, np.unique(words), np.unique(words[numbers]), math.ceil(STRETCH * len(words) - 1e-9))
        for (label, _), (words, numbers) in zip(templates, parts[len(phrases) :])
    ]
    return Notices(vocabulary, [(label, words) for label, (words, _) in zip(phrases.values(), parts)], known)


def _coded(column: pa.Array, known: Notices) -> tuple[np.ndarray, np.ndarray]:
    """Words as places in the vocabulary, -1 if it lacks them, and each document's first word."""
    texts = Texts(column, lower=True)
    starts, ends, bounds = texts.spans(ALPHANUMERIC)
    prints = texts.hasher()(starts, ends)
    if not len(known.vocabulary):
        return np.full(len(prints), -1), bounds
    at = np.minimum(np.searchsorted(known.vocabulary, prints), len(known.vocabulary) - 1)
    return np.where(known.vocabulary[at] == prints, at, -1), bounds


def _word_counts(known: Notices):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = len(known.vocabulary), np.zeros(len(known.vocabulary), np.int64)
        for batch in text_chunks(batches, "text"):
            codes, _ = _coded(batch.column("text"), known)
            total += np.bincount(codes[codes >= 0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["word", "n"])

    return rows


def _distinct_in_windows(codes: np.ndarray, places: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """For the window of ``width`` words from each word on, how many different ones of the words at ``places`` it has.

    ``begins`` are the first words of the places' documents. A word counts for the
    windows that begin behind its last use and reach it.
    """
    order = np.argsort(codes[places], kind="stable")
    before = np.full(len(places), -1)
    again = codes[places[order[1:]]] == codes[places[order[:-1]]]
    before[order[1:][again]] = places[order[:-1][again]]
    least = np.maximum(np.maximum(before + 1, places - width + 1), begins)
    size = len(codes) + 1
    return np.cumsum(np.bincount(least, minlength=size) - np.bincount(places + 1, minlength=size))[:-1]


def notice_windows(
    codes: np.ndarray, bounds: np.ndarray, template: Template, need: int, frequency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """First words of windows with at least ``need`` of a template's words and all its numbers, and their shared words."""
    none = np.zeros(0, np.int64)
    rarest = template.words[np.argsort(frequency[template.words], kind="stable")][: len(template.words) - need + 1]
    lookup = np.zeros(len(frequency) + 1, bool)  # the last one is for words outside the vocabulary
    lookup[rarest] = True
    rare = np.flatnonzero(lookup[codes])
    if not len(rare):
        return none, none
    lookup[template.words] = True
    near = np.concatenate(([0], np.cumsum(lookup[codes])))
    low, high = np.maximum(rare - template.width + 1, 0), np.minimum(rare + template.width, len(codes))
    enough = near[high] - near[low] >= need
    places = np.flatnonzero(lookup[codes] & covered(low[enough], high[enough], len(codes)))
    if not len(places):
        return none, none
    begins = bounds[np.searchsorted(bounds, places, "right") - 1]
    shared = _distinct_in_windows(codes, places, begins, template.width)
    found = shared >= need
    if len(template.numbers):
        numbers = np.isin(codes[places], template.numbers)
        found &= _distinct_in_windows(codes, places[numbers], begins[numbers], template.width) == len(template.numbers)
    return np.flatnonzero(found), shared[found]


def _labels(found: list[tuple[np.ndarray, str]], size: int) -> list[str]:
    """Every document's distinct labels, sorted and joined by commas, from documents per label."""
    labels: list[set[str]] = [set() for _ in range(size)]
    for documents, label in found:
        for document in np.unique(documents).tolist():
            labels[document].add(label)
    return [",".join(sorted(names)) for names in labels]


def _scan(known: Notices, frequency: np.ndarray, containment: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            codes, bounds = _coded(batch.column("text"), known)
            size = len(bounds) - 1
            owner = owners(bounds)
            hits, score, base = np.zeros(len(codes), np.int64), np.zeros(size), []
            for label, phrase in known.phrases:
                places = np.flatnonzero(codes[: max(len(codes) - len(phrase) + 1, 0)] == phrase[0])
                places = places[places + len(phrase) <= bounds[owner[places] + 1]]
                for step, code in enumerate(phrase):
                    places = places[codes[places + step] == code]
                hits[places] += 1
                score[owner[places]] = 1
                base.append((owner[places], label))
            more = list(base)
            for template in known.templates:
                need = max(1, math.ceil(containment * len(template.words) - 1e-9))
                found, shared = notice_windows(codes, bounds, template, need, frequency)
                np.maximum.at(score, owner[found], shared / max(len(template.words), 1))
                more.append((owner[found], template.label))

            places = np.flatnonzero(hits)
            row = owner[places]
            first, last = np.full(size, -1), np.full(size, -1)
            last[row] = places - bounds[row]
            first[row[::-1]] = (places - bounds[row])[::-1]
            missing = first < 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(np.concatenate(([0], np.cumsum(hits)))[bounds])),
                    pa.array(first, mask=missing),
                    pa.array(last, mask=missing),
                    pa.array(_labels(base, size), pa.string()),
                    pa.array(_labels(more, size), pa.string()),
                    pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return rows


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Licence labels of every document.

    Takes ``doc_id`` and ``text``. ``n_base`` counts the places of phrases,
    ``first_word`` and ``last_word`` are the first and last of them.
    ``base_labels`` come from phrases, ``labels`` also from templates, of which
    there may be any number; numbers in a template must all be there. ``score``
    is the best containment found, 1 for a phrase. Without text all are empty.
    Repeated rows are judged each.
    """
    known = notices(phrases, templates)
    documents = documents.select("doc_id", "text")
    counts = documents.select("text").mapInArrow(_word_counts(known), "word long, n long").groupBy("word")
    frequency = np.zeros(len(known.vocabulary), np.int64)
    for word, n in counts.agg(F.sum("n")).collect():  # one row per template word
        frequency[word] = n
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        _scan(known, frequency, containment),
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document of the folder."""
    return scan_licenses(read_table(spark, folder, "documents"))
