"""Finding short licence notices in texts, misspelled ones included.

A notice with at most k edits still has one of k + 1 pieces unchanged.  One pass with an
automaton of all pieces names the places worth a look; there the regex library matches the
whole notice with bounded errors.  Digits must be right, since they tell versions apart.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourly_archive.llm.text_arrays import in_parts, text_bytes

#: Opening or telling words of common licences, in lower case without punctuation.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2 0": "mpl-2",
    "eclipse public license version 2 0": "epl-2",
    "boost software license version 1 0": "boost-1",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "all rights reserved": "all-rights-reserved",
}
#: Words that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

LETTERS_PER_ERROR = 15
#: Every byte that is no part of a word becomes a space, and A-Z become lower case.
AS_WORDS = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = "array<struct<label: string, start: long, end: long, word: long, errors: int, phrase: boolean, score: double>>"


class Notice(NamedTuple):
    text: str
    label: str
    errors: int
    pattern: regex.Pattern


class Match(NamedTuple):
    errors: int
    start: int
    end: int
    notice: Notice


def notice(text: str, label: str) -> Notice:
    errors = len(text) // LETTERS_PER_ERROR
    pattern = regex.compile(rf"(?b)(?<= )(?:{text}){{e<={errors}:[^0-9]}}(?= )")
    return Notice(text, label, errors, pattern)


def pieces(text: str, n: int) -> list[tuple[int, str]]:
    """`n` parts of a text that make it up, with their places."""
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Finder:
    """Looks for notices and phrases in texts made of words with a space around each."""

    def __init__(self, notices: dict[str, str], phrases: dict[str, str]):
        self.seeds = ahocorasick.Automaton()
        uses = defaultdict(list)
        for text, label in notices.items():
            known = notice(text, label)
            for at, piece in pieces(text, known.errors + 1):
                uses[piece].append((at, known))
        for text, label in phrases.items():
            uses[f" {text} "].append((-1, label))
        for seed, users in uses.items():
            self.seeds.add_word(seed, (len(seed), users))
        if uses:
            self.seeds.make_automaton()

    def find(self, words: str) -> tuple[list[tuple[int, int, str]], list[Match]]:
        """Start, end and label of every phrase, and the notices, none of which overlap."""
        phrases, places = [], {}
        for last, (length, users) in self.seeds.iter(words) if len(self.seeds) else ():
            start = last + 1 - length
            for at, what in users:
                if at < 0:
                    phrases.append((start + 1, last, what))
                else:
                    places[what.text, start - at] = what
        return phrases, apart([m for (_, start), known in places.items() for m in near(words, start, known)])


def near(words: str, start: int, known: Notice) -> Iterator[Match]:
    """The best match of a notice that begins within its errors of `start`."""
    first = max(0, start - known.errors - 1)
    found = known.pattern.search(words[first : start + len(known.text) + known.errors + 1])
    if found:
        yield Match(sum(found.fuzzy_counts), first + found.start(), first + found.end(), known)


def apart(matches: list[Match]) -> list[Match]:
    """Of overlapping matches the one with the fewest errors, then the longest, in order."""
    kept: list[Match] = []
    for match in sorted(set(matches), key=lambda m: (m.errors, m.start - m.end, m.start, m.notice.text)):
        if all(match.end <= other.start or other.end <= match.start for other in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m.start)


def located(text: str, words: str, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Start and end in the text itself, in code points, of spans of `words`, and the
    number of their first word."""
    places = [m.span() for m in WORD.finditer(text)]
    out = []
    for start, end in spans:
        first = words.count(" ", 0, start) - 1
        out.append((places[first][0], places[first + words.count(" ", start, end)][1], first))
    return out


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words and what was found in each text: label, start and end in code
    points, number of the first word, errors, whether it is a phrase, and a score (1 for
    no errors).  Phrases come first, each in order of place, and may overlap.

    Keys of `notices` and `phrases` are words in lower case with single spaces between
    them.  A null text has no words."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(notices, phrases)
        for batch in in_parts(batches):
            n_words, found = [], []
            for raw in text_bytes(batch.column("text")):
                parts = raw.translate(AS_WORDS).split()
                words = f" {b' '.join(parts).decode()} "
                exact, fuzzy = finder.find(words)
                rows = []
                if exact or fuzzy:
                    spans = located(raw.decode(), words, [(a, b) for a, b, _ in exact] + [(m.start, m.end) for m in fuzzy])
                    told = [(label, 0, True, 1.0) for *_, label in exact]
                    told += [(m.notice.label, m.errors, False, 1 - m.errors / len(m.notice.text)) for m in fuzzy]
                    rows = [
                        {"label": label, "start": start, "end": end, "word": word, "errors": errors, "phrase": phrase, "score": score}
                        for (start, end, word), (label, errors, phrase, score) in zip(spans, told)
                    ]
                n_words.append(len(parts))
                found.append(rows)
            kind = pa.struct(
                [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64())]
                + [("errors", pa.int32()), ("phrase", pa.bool_()), ("score", pa.float64())]
            )
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, f"doc_id long, n_words long, found {FOUND}")
