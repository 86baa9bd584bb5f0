"""Licence notices in texts, also when they are misspelt or slightly reworded.

A notice with at most k edits still has at least one of any k + 1 parts of it unchanged. One pass
of a string automaton finds those parts, and only around them a bounded-error regular expression
looks for the whole notice and counts its edits.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortcast.llm.rows import WORDS, append_columns

#: Names of licences that count wherever they stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices by which authors put a work under a licence, as words.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "mozilla public license version 2 0": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "creative commons attribution 4 0 international license": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: One edit is allowed for every so many characters of a notice.
CHARACTERS_PER_EDIT = 12


@dataclass(frozen=True)
class Notice:
    text: str
    label: str
    edits: int

    def seeds(self) -> list[tuple[int, str]]:
        """The notice in ``edits`` + 1 parts of about equal length, with their places."""
        cuts = [i * len(self.text) // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.notices = [Notice(t, label, len(t) // CHARACTERS_PER_EDIT) for t, label in notices.items()]
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.edits}}}") for n in self.notices]
        entries: dict[str, list[tuple]] = {}
        for phrase, label in phrases.items():
            entries.setdefault(f" {phrase} ", []).append((label,))
        for i, notice in enumerate(self.notices):
            for offset, seed in notice.seeds():
                entries.setdefault(seed, []).append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in entries.items():
            self.automaton.add_word(seed, (len(seed), uses))
        if entries:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Phrases (label, first word) and notices (label, first word, word after the last, edits)."""
        text = f" {b' '.join(words).decode('latin-1')} "
        starts = [0, *accumulate(len(w) + 1 for w in words)]  # of each word's leading space
        phrases, near = [], {}
        for last, (length, uses) in self.automaton.iter(text) if len(self.automaton) else ():
            start = last - length + 1
            for use in uses:
                if len(use) == 1:
                    phrases.append((use[0], start))
                else:
                    near.setdefault(use[0], []).append(start - use[1])
        found = sorted(self._verified(text, near), key=lambda m: (m[2] / (m[1] - m[0]), m[0] - m[1], m[0]))
        best: list[tuple] = []  # by place; none overlaps another
        for match in found:
            at = bisect_left(best, match)
            if (at == 0 or best[at - 1][1] <= match[0]) and (at == len(best) or match[1] <= best[at][0]):
                best.insert(at, match)

        def word_at(place: int) -> int:
            return bisect_right(starts, place) - 1

        return (
            sorted(((label, word_at(at)) for label, at in phrases), key=lambda p: p[1]),
            sorted(((label, word_at(a), word_at(b - 1) + 1, edits) for a, b, edits, label in best), key=lambda n: n[1]),
        )

    def _verified(self, text: str, near: dict[int, list[int]]) -> set[tuple[int, int, int, str]]:
        """Matches (start, end, edits, label) around the places where a notice could begin."""
        out = set()
        for i, starts in near.items():
            notice, done = self.notices[i], -len(text)  # a notice may have lost its start
            for start in sorted(starts):
                if start <= done:
                    continue
                low = max(0, start - notice.edits)
                match = self.patterns[i].search(text, low, start + len(notice.text) + 2 * notice.edits)
                if match:
                    skip = len(match[0]) - len(match[0].lstrip(" "))
                    out.add((match.start() + skip, match.end() - (match[0][-1] == " "), sum(match.fuzzy_counts), notice.label))
                    done = match.start() + notice.edits
        return out


def find_notices(
    docs: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases``, ``notices`` and ``score``.

    Words are runs of ASCII letters and digits and of other characters, with A-Z in lower case.
    ``phrases`` has every place of a phrase, ``notices`` every place of a notice with its edits
    (the best where several overlap). ``score`` is 1 for a text with a phrase, otherwise the
    share of its best notice that is unchanged, or 0. Null and empty texts have nothing.
    """
    word = T.StructField("first_word", T.LongType())
    phrase = T.StructType([T.StructField("label", T.StringType()), word])
    notice = T.StructType([*phrase, T.StructField("end_word", T.LongType()), T.StructField("edits", T.LongType())])
    fields = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("phrases", T.ArrayType(phrase)),
            T.StructField("notices", T.ArrayType(notice)),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def start():
        scanner = Scanner(phrases, notices)
        lengths = {label: max(len(t) for t, own in notices.items() if own == label) for label in notices.values()}

        def one(text):
            words = (text or b"").translate(WORDS).split()
            named, near = scanner.scan(words)
            score = 1.0 if named else max((max(0.0, 1 - n[3] / lengths[n[0]]) for n in near), default=0.0)
            return len(words), named, near, score

        return lambda texts: list(zip(*map(one, texts))) or [[], [], [], []]

    return append_columns(docs, text_col, fields, start, keep)
