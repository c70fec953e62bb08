"""Finds licence notices in texts, also changed or wrapped ones, and outright mentions of licences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.llm.tables import slices, with_text_columns
from tickwork.llm.wordhash import Words, words

#: A licence is mentioned where the words of one of these stand one after another.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices that authors put into their works, by label.
NOTICES = {
    "gpl-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
        more details.""",
    "apache-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "mit-notice": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions""",
    "bsd-notice": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    "isc-notice": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
}
#: Templates that are broadcast, in bytes of text. More are refused, not searched for in part.
MAX_TEMPLATE_BYTES = 16_000_000

ADDED = T.StructType([*(T.StructField(c, T.LongType()) for c in ("n_words", "n_mentions", "first_word", "last_word")),
                      *(T.StructField(c, T.ArrayType(T.StringType())) for c in ("mentioned", "notices")), T.StructField("score", T.DoubleType())])


@dataclass
class Templates:
    """Distinct words of the templates (hashes, sorted), and the numbers of those in each template. size: how many words
    a block may need to hold each, a power of two; blocks of twice that many words, each half a block after the last,
    hold every passage of that size whole."""
    labels: list[str]
    vocabulary: np.ndarray
    members: list[np.ndarray]
    size: list[int]

    @classmethod
    def of(cls, rows: list[tuple[str, str]]) -> Templates:
        split = [(label, words(pa.array([text])).hash) for label, text in rows]
        split = [(label, h) for label, h in split if len(h)]
        vocabulary = np.unique(np.concatenate([h for _, h in split])) if split else np.zeros(0, np.uint64)
        return cls([label for label, _ in split], vocabulary, [np.unique(np.searchsorted(vocabulary, h)) for _, h in split],
                   [1 << (len(h) - 1).bit_length() for _, h in split])

    def known(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words of the texts are in some template, and their numbers in the vocabulary."""
        if not len(self.vocabulary):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.zeros(1 << 16, bool)
        low[self.vocabulary & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(low[w.hash & np.uint64(0xFFFF)])
        number = np.minimum(np.searchsorted(self.vocabulary, w.hash[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[number] == w.hash[maybe]
        return maybe[same], number[same]


class Join:
    """Set-similarity join of text blocks with templates: which blocks hold at least a share of a template's words.

    All sets are put in one order, the rarest words of the corpus first. A block with enough of a template's words has one
    of them among the first of the template, as too few would follow otherwise; these few rare words are what is looked
    up (prefix filter). Pairs are left out where the block is too small (length filter) or too few words can follow the
    one shared (positional filter). The rest are compared whole.
    """

    def __init__(self, templates: Templates, counts: np.ndarray, share: float):
        self.templates = templates
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.lexsort((templates.vocabulary, counts))] = np.arange(len(counts))
        self.sets = [np.sort(self.rank[m]) for m in templates.members]
        self.least = [max(1, ceil(share * len(s) - 1e-9)) for s in self.sets]
        self.classes = {}
        for size in set(templates.size):
            listed = [(rank, place, t) for t, s in enumerate(self.sets) if templates.size[t] == size
                      for place, rank in enumerate(s[:len(s) - self.least[t] + 1].tolist())]
            rank, place, template = np.array(sorted(listed), np.int64).T
            self.classes[size] = np.searchsorted(rank, np.arange(len(counts) + 1)), place, template

    def pairs(self, w: Words, starts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, template, share of the template's words in a block) for each block and template that match. starts:
        the first word of each text."""
        at, number = self.templates.known(w)
        rank, row = self.rank[number], w.row[at]
        place = at - starts[row]
        for size, (postings, place_of, template_of) in self.classes.items():
            block = place // size  # each word is in the block that starts here and in the one that started before
            span = int(block.max(initial=0)) + 2
            keys = np.unique(np.concatenate([(row * span + b + 1) * len(self.rank) + rank for b in (block, block - 1)]))
            block_of, r = keys // len(self.rank), keys % len(self.rank)
            first = np.searchsorted(block_of, block_of)
            held = np.searchsorted(block_of, block_of, "right") - first
            n = postings[r + 1] - postings[r]
            entry = np.repeat(np.arange(len(keys)), n)
            listed = np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n) + postings[r[entry]]
            template, least = template_of[listed], np.array(self.least)[template_of[listed]]
            sizes = np.array([len(s) for s in self.sets])[template]
            follow = np.minimum(sizes - place_of[listed], held[entry] - (entry - first[entry]))
            alive = np.flatnonzero((held[entry] >= least) & (follow >= least))
            for code in np.unique(first[entry[alive]] * len(self.sets) + template[alive]).tolist():
                begin, t = divmod(code, len(self.sets))
                shared = len(np.intersect1d(r[begin:begin + held[begin]], self.sets[t], assume_unique=True))
                if shared >= self.least[t]:
                    yield int(block_of[begin] // span), t, shared / len(self.sets[t])


def word_counts(docs: DataFrame, templates: Templates, text: str = "text") -> np.ndarray:
    """How often each word of the templates stands in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(templates.known(words(part.column(text)))[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["word", "n"])

    counts = np.zeros(len(templates.vocabulary), np.int64)
    for r in docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[r.word] = r.n
    return counts


def _mentions(w: Words, phrases: list[tuple[np.ndarray, str]]) -> Iterator[tuple[int, str]]:
    """First word and label of every place where a phrase's words stand one after another in one text."""
    for hashes, label in phrases:
        at = np.flatnonzero(w.hash[:len(w.hash) - len(hashes) + 1] == hashes[0])
        for k, h in enumerate(hashes[1:], 1):
            at = at[(w.hash[at + k] == h) & (w.row[at + k] == w.row[at])]
        yield from ((i, label) for i in at.tolist())


def find_licences(docs: DataFrame, notices: dict[str, str] | None = None, phrases: dict[str, str] | None = None, share: float = 0.8,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs with the licences that each text mentions or has a notice of.

    A notice is found if some block of the text holds at least share of its distinct words. Blocks of a notice are runs of
    words up to four times as long as the notice, laid so that any passage of its length is whole in one. Case (A-Z),
    punctuation and line breaks don't matter. Added columns:

    - n_words; n_mentions: places where a phrase's words stand one after another, first_word and last_word: the first word
      of the first and last such place, from 0 (null if there is none),
    - mentioned and notices: labels of the phrases and notices found, sorted, each once,
    - score: the largest share of a notice's words in one block, of those found; 1 if a phrase is; else 0.

    A null or empty text has no words. Columns of docs that have the name of an added one are replaced; keep limits the
    columns returned. Words are compared by 64-bit hashes.

    Notices are broadcast, so their text may have at most MAX_TEMPLATE_BYTES.
    """
    notices, phrases = NOTICES if notices is None else notices, PHRASES if phrases is None else phrases
    if sum(len(t.encode()) for t in notices.values()) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"notices have over {MAX_TEMPLATE_BYTES} bytes: search for them in several calls")
    templates = Templates.of(sorted(notices.items()))
    join = Join(templates, word_counts(docs, templates, text), share)
    split = [(h, label) for phrase, label in phrases.items() if len(h := words(pa.array([phrase])).hash)]
    shared = docs.sparkSession.sparkContext.broadcast((join, split))

    def scan(texts: pa.Array) -> list[pa.Array]:
        join, split = shared.value
        w = words(texts)
        counts = w.counts()
        starts = np.cumsum(counts) - counts
        places: list[list[int]] = [[] for _ in counts]
        mentioned: list[set[str]] = [set() for _ in counts]
        found: list[set[str]] = [set() for _ in counts]
        score = np.zeros(len(counts))
        for i, label in _mentions(w, split):
            row = w.row[i]
            places[row].append(i - int(starts[row]))
            mentioned[row].add(label)
            score[row] = 1
        for row, t, held in join.pairs(w, starts):
            found[row].add(join.templates.labels[t])
            score[row] = max(score[row], held)
        labels = pa.list_(pa.string())
        return [pa.array(counts, pa.int64()), pa.array([len(p) for p in places], pa.int64()),
                *(pa.array([f(p) if p else None for p in places], pa.int64()) for f in (min, max)),
                pa.array([sorted(x) for x in mentioned], labels), pa.array([sorted(x) for x in found], labels), pa.array(score)]

    return with_text_columns(docs, text, ADDED, scan, keep)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: where and how often it mentions a licence, and the labels of what it mentions and has notices of."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_licences(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", F.col("n_mentions").alias("n_base"), "first_word", "last_word",
        F.array_join("mentioned", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("mentioned", "notices")), ",").alias("labels"), "score")
