"""Find licence phrases and licence notices in texts.

All phrases and notice templates go into one generalised suffix automaton over
words. Streaming a text through it gives, at every word, the longest run of
words ending there that occurs in any template (its matching statistics). A
phrase is found where the automaton reaches it whole; a notice is found where
long runs chain, in order and with small gaps, into a span that covers most of
its template, so edited and re-wrapped notices are still recognised. The words
that tell a licence from its variants have to be there as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column

from starmart.llm.texts import TextFunction, alphanumeric_words, text_function

PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Standard notices by which works name their licence.
NOTICES = {
    "agpl-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"
    ),
    "apache-1.1": "Licensed under the Apache License, Version 1.1",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-notice": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-4.0-notice": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"
    ),
    "cc-by-nc-nd-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ),
    "cc-by-nc-sa-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ),
    "cc-by-nd-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-4.0-short": "Licensed under CC BY 4.0",
    "cc-by-nc-nd-4.0-short": "Licensed under CC BY-NC-ND 4.0",
    "cc-by-nc-sa-4.0-short": "Licensed under CC BY-NC-SA 4.0",
    "cc-by-nd-4.0-short": "Licensed under CC BY-ND 4.0",
    "cc-by-sa-4.0-short": "Licensed under CC BY-SA 4.0",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ),
    "lgpl-notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"
    ),
    "mit": "Released under the MIT License",
    "mit-notice": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Words that tell a notice from those of similar licences. One of them has to stand in or near its span.
MARKS = {
    "agpl-notice": ("gnu affero general",),
    "apache-1.1": ("version 1 1", "v1 1"),
    "apache-2.0": ("version 2", "v2", "v 2"),
    "cc-by-4.0": ("attribution 4 0",),
    "cc-by-nc-4.0": ("by nc 4 0",),
    "cc-by-nc-4.0-notice": ("attribution noncommercial 4 0",),
    "cc-by-nc-nd-4.0": ("noncommercial noderivatives 4 0",),
    "cc-by-nc-sa-4.0": ("noncommercial sharealike 4 0",),
    "cc-by-nd-4.0": ("attribution noderivatives 4 0",),
    "cc-by-sa-4.0": ("attribution sharealike 4 0",),
    "cc-by-4.0-short": ("by 4 0",),
    "cc-by-nc-nd-4.0-short": ("by nc nd 4 0",),
    "cc-by-nc-sa-4.0-short": ("by nc sa 4 0",),
    "cc-by-nd-4.0-short": ("by nd 4 0",),
    "cc-by-sa-4.0-short": ("by sa 4 0",),
    "gpl-2.0": ("version 2", "v2", "v 2"),
    "gpl-3.0": ("version 3", "v3", "v 3"),
    "gpl-notice": ("gnu general",),
    "lgpl-notice": ("gnu lesser general",),
    "mpl-2.0": ("version 2", "v2", "v 2"),
}

RESULT = (
    "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
    "labels array<string>, score double, spans array<struct<label: string, start: long, end: long, covered: double>>"
)


class WordAutomaton:
    """Generalised suffix automaton: every run of words of every template is a path from state 0."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.ends: list[list[tuple[str, int]]] = [[]]

    def _state(self, longest: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the runs that reach ``state``'s move by ``word`` and are no longer than that."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        twin = self._state(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def add(self, name: str, words: list[bytes]) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new = self._state(self.longest[last] + 1, 0, {})
                while last >= 0 and word not in self.next[last]:
                    self.next[last][word] = new
                    last = self.link[last]
                if last >= 0:
                    self.link[new] = self._split(last, word)
                last = new
            self.ends[last].append((name, at + 1))

    def finish(self) -> None:
        """Give every state the places where its runs end, in all templates."""
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.longest[s]):
            self.ends[self.link[state]].extend(self.ends[state])
        self.ends[0] = []


@dataclass
class _Chain:
    start: int
    end: int
    template_end: int
    covered: int


@dataclass
class LicenseScanner:
    """Phrases count wherever they stand whole; notices need ``cover`` of their words in runs of ``run`` or more."""

    phrases: dict[str, str] = field(default_factory=lambda: PHRASES)
    notices: dict[str, str] = field(default_factory=lambda: NOTICES)
    marks: dict[str, tuple[str, ...]] = field(default_factory=lambda: MARKS)
    run: int = 4
    gap: int = 8
    cover: float = 0.7

    def __post_init__(self) -> None:
        self.automaton = WordAutomaton()
        self.sizes: dict[str, int] = {}
        for kind, texts in (("phrase", self.phrases), ("notice", self.notices)):
            for label, text in texts.items():
                words = alphanumeric_words(text)
                self.sizes[f"{kind}:{label}"] = len(words)
                self.automaton.add(f"{kind}:{label}", words)
        self.automaton.finish()
        self.whole_phrases: list[list[tuple[str, int]]] = [[] for _ in self.automaton.next]
        for state in sorted(range(1, len(self.automaton.next)), key=self.automaton.longest.__getitem__):
            own = {
                (name.partition(":")[2], at)
                for name, at in self.automaton.ends[state]
                if name.startswith("phrase:") and at == self.sizes[name] <= self.automaton.longest[state]
            }
            self.whole_phrases[state] = sorted(own) + self.whole_phrases[self.automaton.link[state]]
        self.notice_ends = [[(n, at) for n, at in places if n.startswith("notice:")] for places in self.automaton.ends]

    def scan(self, text: str) -> tuple:
        words = alphanumeric_words(text)
        phrases, runs = self._matches(words)
        spans = self._chained(runs, words)
        starts = [start for start, _ in phrases]
        found = {label for _, label in phrases}
        score = 1.0 if found else max((s[3] for s in spans), default=0.0)
        return (
            len(words), len(phrases), min(starts, default=None), max(starts, default=None), sorted(found),
            sorted(found | {s[0] for s in spans}), score, spans,
        )

    def _matches(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases as (start, label), and the longest runs as (end, words, state)."""
        moves, link, longest = self.automaton.next, self.automaton.link, self.automaton.longest
        root = moves[0]
        phrases, runs = [], []
        state = size = 0
        for at, word in enumerate(words):
            if not state:
                if word in root:
                    state, size = root[word], 1
                continue
            step = moves[state].get(word)
            if step is None:
                if size >= self.run:
                    runs.append((at, size, state))
                while step is None and state:
                    state = link[state]
                    size = longest[state]
                    step = moves[state].get(word)
                if step is None:
                    continue
            state, size = step, size + 1
            for label, n in self.whole_phrases[state]:
                if n <= size:
                    phrases.append((at + 1 - n, label))
        if size >= self.run:
            runs.append((len(words), size, state))
        return phrases, runs

    def _chained(self, runs: list[tuple[int, int, int]], words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Spans (label, start, end, covered share) of runs that follow each other in a text and in one template."""
        open_chains: dict[str, list[_Chain]] = defaultdict(list)
        closed: list[tuple[str, _Chain]] = []
        for end, size, state in runs:
            for name, template_end in self.notice_ends[state]:
                near = []
                for chain in open_chains[name]:
                    if chain.end + self.gap >= end - size:
                        near.append(chain)
                    else:
                        closed.append((name, chain))
                best = _Chain(end - size, end, template_end, size)
                for chain in near:
                    new = min(end - chain.end, template_end - chain.template_end, size)
                    if new > 0 and template_end - size <= chain.template_end + self.gap and chain.covered + new > best.covered:
                        best = _Chain(chain.start, end, template_end, chain.covered + new)
                open_chains[name] = [*near, best]
        closed += [(name, chain) for name, chains in open_chains.items() for chain in chains]
        # Spans of one label don't overlap, so in their order only the neighbours can stand in a new one's way.
        spans: dict[str, list[tuple[int, int, float]]] = defaultdict(list)
        for name, chain in sorted(closed, key=lambda c: (c[0], -c[1].covered, c[1].start)):
            share = chain.covered / self.sizes[name]
            label = name.partition(":")[2]
            if share < self.cover:
                continue
            own = spans[label]
            at = bisect_left(own, (chain.start,))
            if (at and own[at - 1][1] > chain.start) or (at < len(own) and own[at][0] < chain.end):
                continue
            if self._marked(label, words[max(chain.start - self.gap, 0) : chain.end + self.gap]):
                own.insert(at, (chain.start, chain.end, share))
        return sorted(((label, *span) for label, own in spans.items() for span in own), key=lambda s: (s[1], s[0]))

    def _marked(self, label: str, words: list[bytes]) -> bool:
        text = f" {b' '.join(words).decode()} "
        return label not in self.marks or any(f" {mark} " in text for mark in self.marks[label])


def license_matches(text: Column | str, **settings) -> Column:
    """Licence phrases and notices of a text column, as a struct.

    ``settings`` are those of LicenseScanner. Word positions count from 0;
    ``n_phrases`` counts every place of a phrase, ``phrase_labels`` and
    ``labels`` (with those of notices) are sorted. ``score`` is 1 if a phrase
    was found, else the largest share of a notice that a span covers, else 0.
    A NULL or empty text has no words and no matches.
    """

    def start() -> TextFunction:
        scanner = LicenseScanner(**settings)
        return lambda texts: [scanner.scan(text) for text in texts]

    return text_function(start, RESULT)(text)
