"""Detect license notices with fuzzy matching.

To allow k edits (substitutions, deletions or insertions), a notice is split into k + 1 seeds, at
least one of which must match exactly. A single pass finds the seeds of all notices, and the
``regex`` library's fuzzy matching runs only on a window around each hit.

Texts and notices are normalised to words: runs of digits, letters and non-ASCII characters, with
ASCII letters lowercased. Punctuation, line breaks and comment markers therefore cost no edits.
"""

import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ebbline.llm.tasks import make_text_udf, expand_struct

# License names mapped to their labels. Names must match the normalised text exactly.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notice phrases by label. Uppercase words distinguish licenses, so they must match exactly.
NOTICES = {
    "mit": (
        "MIT license",
        "spdx license identifier MIT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    "apache": (
        "apache license",
        "spdx license identifier APACHE",
        "apache org licenses license",
    ),
    "gpl": ("general public license", "gnu GPL", "spdx license identifier GPL"),
    "lgpl": (
        "lesser general public license",
        "gnu LGPL",
        "spdx license identifier LGPL",
    ),
    "agpl": (
        "affero general public license",
        "gnu AGPL",
        "spdx license identifier AGPL",
    ),
    "gfdl": ("gnu free documentation license",),
    "bsd": (
        "BSD license",
        "BSD 3 clause",
        "spdx license identifier BSD",
        "redistribution and use in source and binary forms",
    ),
    "isc": ("ISC license", "spdx license identifier ISC"),
    "mpl": ("mozilla public license", "spdx license identifier MPL"),
    "epl": ("eclipse public license", "spdx license identifier EPL"),
    "unlicense": ("free and unencumbered software released into the public domain",),
    "cc0": (
        "CC0 1 0",
        "creative commons ZERO",
        "creativecommons org publicdomain ZERO",
    ),
    "cc-by": ("CC BY 4 0", "CC BY 3 0", "under CC BY", "creative commons attribution"),
    "cc-by-sa": ("CC BY SA", "creative commons attribution sharealike"),
    "cc-by-nd": ("CC BY ND", "creative commons attribution noderivatives"),
    "cc-by-nc": ("CC BY NC", "creative commons attribution noncommercial"),
    "cc-by-nc-sa": (
        "CC BY NC SA",
        "creative commons attribution noncommercial sharealike",
    ),
    "cc-by-nc-nd": (
        "CC BY NC ND",
        "creative commons attribution noncommercial noderivatives",
    ),
    "all-rights-reserved": ("ALL rights reserved",),
}

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_FINDINGS_SCHEMA = (
    "n_words long, names array<struct<label: string, word: long>>, "
    "notices array<struct<label: string, start: long, end: long, edits: int, score: double>>"
)


class Notice(NamedTuple):
    """A matched span in code points, end exclusive. ``score`` is 1 - edits / phrase length."""

    label: str
    start: int
    end: int
    edits: int
    score: float


class Findings(NamedTuple):
    """Scan result: word count, license names as (label, first word index), and matched notices."""

    n_words: int
    names: list[tuple[str, int]]
    notices: list[Notice]


class LicenseScanner:
    """Scans individual texts, allowing one edit per ``chars_per_edit``, up to ``max_edits``."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        names: Mapping[str, str] = LICENSE_NAMES,
        chars_per_edit: int = 9,
        max_edits: int = 4,
    ):
        seed_index = defaultdict(list)
        for label, phrases in notices.items():
            for text in phrases:
                matcher = _NoticeMatcher(
                    label, text, min(len(text) // chars_per_edit, max_edits)
                )
                for seed, end in matcher.seeds():
                    seed_index[seed].append((matcher, end))
        labels = {f" {name} ": label for name, label in names.items()}
        self._automaton = ahocorasick.Automaton()
        for key in seed_index.keys() | labels.keys():
            self._automaton.add_word(
                key, (len(key), labels.get(key), seed_index.get(key, ()))
            )
        self._automaton.make_automaton()

    def scan(self, text: str) -> Findings:
        """Return findings in text order, resolving notice overlaps by latest end, then longest."""
        words = text.encode().translate(_NORMALISATION_TABLE).split()
        normalised = f" {b' '.join(words).decode()} "
        names, candidates = [], set()
        for last, (length, label, seed_entries) in self._automaton.iter(normalised):
            if label:
                names.append((last + 2 - length, label))
            candidates.update(
                (matcher, last + 1 - end) for matcher, end in seed_entries
            )
        matches = [
            notice
            for matcher, start in candidates
            if (notice := matcher.verify(normalised, start))
        ]
        if not names and not matches:
            return Findings(len(words), [], [])

        spans = [word.span() for word in _WORD.finditer(text)]
        starts = list(accumulate((end - start + 1 for start, end in spans), initial=1))
        notices, next_start = [], len(normalised)
        for notice in sorted(
            matches, key=lambda n: (-n.end, n.start, n.edits, n.label)
        ):
            if notice.end <= next_start:
                first, last = (
                    bisect_right(starts, pos) - 1 for pos in (notice.start, notice.end)
                )
                notices.append(
                    notice._replace(start=spans[first][0], end=spans[last][1])
                )
                next_start = notice.start
        name_positions = [
            (label, bisect_right(starts, start) - 1) for start, label in sorted(names)
        ]
        return Findings(len(words), name_positions, notices[::-1])


def scan_licenses(
    docs: DataFrame,
    scanner: LicenseScanner | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each row in ``docs`` and return its id and :class:`Findings`.

    Null or empty text has no findings. Null and duplicate ids are kept; other columns are ignored.
    """
    scanner = scanner or LicenseScanner()

    def scan_batch(texts: pa.Array) -> list[Findings]:
        return [scanner.scan(text) for text in texts.to_pylist()]

    return expand_struct(
        docs,
        [id_col],
        make_text_udf(docs.sparkSession, scan_batch, _FINDINGS_SCHEMA)(text_col),
    )


class _NoticeMatcher:
    def __init__(self, label: str, text: str, max_edits: int):
        words = _WORD.findall(text)
        self._label, self._max_edits = label, max_edits
        self._text = " ".join(words).encode().translate(_NORMALISATION_TABLE).decode()
        self._exact_words = {word.lower() for word in words if word.isupper()}
        self._pairs = [self._text[i : i + 2] for i in range(len(self._text) - 1)]
        self._patterns = [
            regex.compile(f" ((?:{regex.escape(self._text)}){{e<={edits}}}) ")
            for edits in range(max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into ``max_edits + 1`` seeds, each paired with its end offset."""
        n_seeds = self._max_edits + 1
        bounds = [len(self._text) * i // n_seeds for i in range(n_seeds + 1)]
        return ((self._text[start:end], end) for start, end in zip(bounds, bounds[1:]))

    def verify(self, normalised: str, start: int) -> Notice | None:
        """Return the whole-word match near ``start`` with the fewest edits, or None."""
        margin = self._max_edits + 1
        window = max(start - margin, 0), start + len(self._text) + margin
        window_text = normalised[slice(*window)]
        # Each edit removes at most two character bigrams, a bound that prunes most candidates.
        n_missing = sum(bigram not in window_text for bigram in self._pairs)
        for edits in range((n_missing + 1) // 2, self._max_edits + 1):
            match = self._patterns[edits].search(normalised, *window)
            if match and self._exact_words <= set(match[1].split()):
                return Notice(
                    self._label, *match.span(1), edits, 1 - edits / len(self._text)
                )
        return None
