"""License statements in texts: fixed phrases and marked-up templates.

A template is wording with two kinds of markup: ``[...]`` is an optional
region, which can hold further markup, and ``{n}`` a replaceable region of up
to ``n`` words, such as a year or a holder's name.  A template is compiled
into an automaton over words.  A text is accepted if the automaton matches
somewhere in it, that is, if all mandatory wording is there, word for word.

Phrases are found for all texts of a block at once by comparing word hashes.
Each template names one run of its mandatory words; only texts that have this
run are read by its automaton, so few texts need a Python loop.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadstar.llm import textblocks as tb
from roadstar.llm.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
    "[1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
    "[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
    "in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTISING = "[3] all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by {20} "
_BSD_NAMES = "[3] [4] neither the name of {12} nor the names of {2} contributors may be used to endorse or promote products derived from this software without specific prior written permission "
_BSD_DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary or consequential damages "
    "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any theory of liability "
    "whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage"
)

# Whole texts of short licenses and customary notices of long ones, by SPDX identifier.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2 0",
    "bsd-2-clause": _BSD + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause": _BSD + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "cc-by-4.0": "licensed under [a] [the] [creative commons] cc by 4 0 [international] [license]",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] cc by nc 4 0 [international] [license]",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] cc by sa 4 0 [international] [license]",
    "gpl-2.0": "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2",
    "gpl-3.0": "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3",
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies "
    "the software is provided as is and {8} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness "
    "in no event shall {8} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
    "whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software",
    "mit": "[released] [licensed] [available] under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of {8} and associated documentation files [the {2}] to deal in {3} without restriction "
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of {3} and to permit persons to whom {3} is furnished to do so "
    "subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions of {3} "
    "{3} is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
    "in no event shall {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with {3} or the use or other dealings in {3}",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "notice": "copyright [c] {1} [by] {6} all rights reserved",
}


@dataclass
class Automaton:
    """States with word steps, free steps and steps on any word; the last state accepts."""

    steps: list[dict[str, int]] = field(default_factory=lambda: [{}])
    free: list[list[int]] = field(default_factory=lambda: [[]])
    any_word: list[int | None] = field(default_factory=lambda: [None])
    mandatory: list[str] = field(default_factory=list)
    """The longest run of words that every accepted text has."""

    def _add(self) -> int:
        self.steps.append({})
        self.free.append([])
        self.any_word.append(None)
        return len(self.steps) - 1

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that free steps lead to."""
        out, todo = set(states), list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in out:
                    out.add(state)
                    todo.append(state)
        return out

    def find(self, words: list[str]) -> bool:
        """Whether the wording stands anywhere among the words."""
        start, last, states = self.reach({0}), len(self.steps) - 1, set()
        for word in words:
            after = {s for state in states | start for s in (self.steps[state].get(word), self.any_word[state]) if s is not None}
            states = self.reach(after)
            if last in states:
                return True
        return False


def compile_template(template: str) -> Automaton:
    """Compile marked-up wording; see the module's description for the markup."""
    out, opened, run = Automaton(), [], []
    at = 0
    for token in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template.lower()):
        if token == "[":
            opened.append(at)
        elif token == "]":
            end = out._add()
            out.free[at].append(end)
            out.free[opened.pop()].append(end)
            at = end
        elif token[0] == "{":
            end_of = [at]
            for _ in range(int(token[1:-1])):
                state = out._add()
                out.any_word[end_of[-1]] = state
                end_of.append(state)
            at = out._add()
            for state in end_of:
                out.free[state].append(at)
        else:
            state = out._add()
            out.steps[at][token] = state
            at = state
        run = [*run, token] if token[0] not in "[]{" and not opened else []
        out.mandatory = max(out.mandatory, run, key=len)
    if opened or not out.mandatory:
        raise ValueError(f"unbalanced brackets or no mandatory words: {template}")
    return out


def phrase_places(found: tb.Words, phrase: str) -> np.ndarray:
    """Numbers of the words, within a block, where the phrase starts; it stays inside one text."""
    parts = [tb.hash_word(w) for w in phrase.split()]
    if len(found.hashes) < len(parts):
        return np.empty(0, np.int64)
    places = np.flatnonzero(found.hashes[: len(found.hashes) - len(parts) + 1] == np.uint64(parts[0]))
    for i, part in enumerate(parts[1:], 1):
        places = places[found.hashes[places + i] == np.uint64(part)]
    ends = found.text_starts[np.searchsorted(found.text_starts, places, side="right")]
    return places[places + len(parts) <= ends]


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License wording of every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start, null without any), base_labels,
    templates (accepted ones, sorted), labels (both kinds, distinct and sorted)
    and score: 1 if a template is accepted, 0.5 for phrases alone, else 0.
    Null and empty texts have no words.
    """
    compiled = {label: compile_template(t) for label, t in sorted(templates.items())}

    def scan(block: tb.Block) -> list[tuple]:
        found = tb.words(block, tb.PUNCTUATION)
        data = tb.lowered(block.data)
        base: list[dict] = [{} for _ in range(block.n_texts)]
        for phrase, label in phrases.items():
            places = phrase_places(found, phrase)
            for text, place in zip(np.searchsorted(found.text_starts, places, side="right") - 1, places):
                base[text].setdefault(label, []).append(int(place - found.text_starts[text]))
        accepted: list[list[str]] = [[] for _ in range(block.n_texts)]
        words: dict[int, list[str]] = {}
        for label, automaton in compiled.items():
            places = phrase_places(found, " ".join(automaton.mandatory))
            for text in np.unique(np.searchsorted(found.text_starts, places, side="right") - 1).tolist():
                if text not in words:
                    span = slice(found.text_starts[text], found.text_starts[text + 1])
                    words[text] = [data[a:b].tobytes().decode() for a, b in zip(found.starts[span], found.ends[span])]
                if automaton.find(words[text]):
                    accepted[text].append(label)
        rows = []
        for n, labels, more in zip(found.per_text.tolist(), base, accepted):
            places = [p for of in labels.values() for p in of]
            rows.append((n, len(places), min(places, default=None), max(places, default=None), sorted(labels), more, sorted({*labels, *more}), 1.0 if more else 0.5 if labels else 0.0))
        return rows

    text_list = pa.list_(pa.string())
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), text_list, text_list, text_list, pa.float64())
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "templates", "labels", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                columns = [pa.array(c, t) for c, t in zip(zip(*scan(block)), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_texts), *columns], names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, templates array<string>, labels array<string>, score double"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every text of ``documents``, comma-joined."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    return found.selectExpr(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "array_join(base_labels, ',') AS base_labels", "array_join(labels, ',') AS labels", "score"
    )
