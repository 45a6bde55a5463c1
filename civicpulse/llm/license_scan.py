"""License notices in files, by matching statistics against known templates.

All templates form one suffix automaton over words. Reading a text through it
gives, at every word, the longest run ending there that stands in some template.
Long runs of one template are chained in order into the spans it covers.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (phrase, label): a text has the label wherever the whole phrase stands.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
# (label, wording) of common license notices.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("mit", "Released under the MIT License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
# Shortest run of template words that counts, and most words between two runs of one span.
MIN_RUN = 4
MAX_GAP = 8
# A span needs this share of its template's words.
MIN_COVER = 0.5

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def license_words(text: str | None) -> list[str]:
    """Words in order, A-Z in lower case; null has none."""
    return WORD.findall((text or "").translate(_LOWER))


class SuffixAutomaton:
    """All runs of words of several sequences; each state is a set of runs with equal ends."""

    def __init__(self, sequences: list[list[str]]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        # One place (sequence, past-the-end word) where the state's runs stand, for each sequence.
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            state = 0
            for at, word in enumerate(words, 1):
                state = self._extend(state, word)
                up = state
                while up > 0 and number not in self.places[up]:
                    self.places[up][number] = at
                    up = self.link[up]

    def _state(self, length: int, link: int, moves: dict[str, int], places: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.places.append(places)
        return len(self.next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for the runs of ``state`` followed by ``word``, alone."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        own = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]), dict(self.places[to]))
        self.link[to] = own
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: str) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """``(index, state, length)`` of the longest known run ending at each word, where there is one."""
        state = length = 0
        known = self.next[0]
        for at, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state][word]
            length += 1
            yield at, state, length


class LicenseScanner:
    """Finds phrases and covered templates in lists of words."""

    def __init__(self, phrases=PHRASES, templates=TEMPLATES) -> None:
        self.phrases = [(license_words(p), label) for p, label in phrases]
        self.templates = [(license_words(t), label) for label, t in templates]
        self.automaton = SuffixAutomaton([w for w, _ in self.phrases + self.templates])

    def scan(self, words: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]:
        """Places ``(start, phrase)`` and spans ``(start, end, template, share covered)``."""
        auto, n = self.automaton, len(self.phrases)
        places, runs = [], {}
        for at, state, length in auto.statistics(words):
            up, reach = state, length
            while up > 0:
                for number, end in auto.places[up].items():
                    if number < n:
                        size = len(self.phrases[number][0])
                        if end == size and auto.length[auto.link[up]] < size <= reach:
                            places.append((at + 1 - size, number))
                up = auto.link[up]
                reach = auto.length[up]
            if length >= MIN_RUN:
                for number, end in auto.places[state].items():
                    if number >= n:
                        runs.setdefault(number, []).append((at + 1 - length, at + 1, end))
        spans = []
        for number, found in runs.items():
            spans += self._chain(number, found)
        return sorted(places), sorted(spans)

    def _chain(self, number: int, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Join runs that follow one another both in the text and in the template."""
        size = len(self.templates[number - len(self.phrases)][0])
        spans, start, end, place, covered = [], 0, -1, 0, 0
        for run_start, run_end, run_place in [*runs, (1 << 60, 1 << 60, 0)]:
            if end >= 0 and run_start - end <= MAX_GAP and run_place > place:
                covered += min(run_end - max(run_start, end), run_place - place)
            else:
                if end >= 0 and covered >= MIN_COVER * size:
                    spans.append((start, end, number - len(self.phrases), min(1.0, covered / size)))
                start, covered = run_start, run_end - run_start
            end, place = run_end, run_place
        return spans


def scan_licenses(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES) -> DataFrame:
    """License findings for each row of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``n_words``, ``phrases`` (start and label of every place
    where a phrase stands whole), ``spans`` (start, end, label and covered share
    of each template span) and ``score``: 1 if a phrase stands whole, else the
    largest covered share, else 0. Offsets count words. Null counts as empty,
    repeated rows stay, and other columns are ignored.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = license_words(text)
                places, spans = scanner.scan(words)
                out.append((doc_id, len(words), [(at, scanner.phrases[p][1]) for at, p in places],
                            [(a, b, scanner.templates[t][1], share) for a, b, t, share in spans],
                            1.0 if places else max((s[3] for s in spans), default=0.0)))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "phrases", "spans", "score"])

    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {kind}, n_words long, phrases array<struct<start:long,label:string>>, "
              "spans array<struct<start:long,end:long,label:string,share:double>>, score double")


def license_report(docs: DataFrame) -> DataFrame:
    """Counts, first and last place, and labels of the notices in each document."""
    found = scan_licenses(docs)
    base = F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["start"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("spans", lambda s: s["label"]))).alias("labels"), "score", "spans")
