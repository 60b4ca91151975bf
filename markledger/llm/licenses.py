"""Fuzzy detection of licence notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly. A single Aho-Corasick pass finds all seeds, so the expensive fuzzy match only runs on the
text around them.

Texts and notices are normalised to words joined by single spaces. A word is a run of ASCII
letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.workers import Columns, map_chunks


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Licence family names. These are too short for fuzzy matching.
LICENSE_NAMES = (
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("mit", "mit license"),
)

# Standard wording of common licences. Each edit limit is too low to match a different licence.
SHORT_NOTICES = (
    LicenseNotice("gpl", "gnu general public licence", 2),
    LicenseNotice("apache", "apache licence", 2),
    LicenseNotice("mit", "mit licence"),
    LicenseNotice("gpl", "the gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("apache", "licensed under the apache license", 3),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 4
    ),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)

SCAN_SCHEMA = """
    doc_id long, n_words long,
    matches array<struct<
        label string, phrase string, edits int, word long, start long, end long>>"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class _NoticeMatch(NamedTuple):
    """A verified match; ``start`` and ``end`` are offsets into the normalised text."""

    start: int
    end: int
    edits: int
    notice: LicenseNotice


def _normalize_words(text: str) -> str:
    """Return the normalised words of ``text`` with one space before, between and after them."""
    normalized = b" %b " % text.encode().translate(_NORMALIZE_TABLE)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized.decode()


class NoticeFinder:
    """Matches a list of notices using a seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._patterns: dict[LicenseNotice, list[regex.Pattern]] = {}
        seeds = defaultdict(list)
        for label, raw_phrase, max_edits in notices:
            phrase = _normalize_words(raw_phrase).strip(" ")
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"{raw_phrase!r} cannot be searched for with {max_edits} edits"
                )
            notice = LicenseNotice(label, phrase, max_edits)
            self._patterns[notice] = [
                regex.compile(rf"(?<= )(?! )(?:{phrase}){{e<={edits}}}(?<! )(?= )")
                for edits in range(max_edits + 1)
            ]
            boundaries = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                seeds[phrase[start:end]].append((notice, end))
        if not seeds:
            raise ValueError("there must be a notice to search for")
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def _verify(
        self, normalized: str, notice: LicenseNotice, expected_start: int
    ) -> _NoticeMatch | None:
        """Return the word-aligned match with the fewest edits near ``expected_start``, if any."""
        margin = notice.max_edits + 1
        window_start = max(0, expected_start - margin)
        window = normalized[window_start : expected_start + len(notice.phrase) + margin]
        patterns = self._patterns[notice]
        if patterns[-1].search(window):
            for edits, pattern in enumerate(patterns):
                if match := pattern.search(window):
                    return _NoticeMatch(
                        window_start + match.start(),
                        window_start + match.end(),
                        edits,
                        notice,
                    )
        return None

    def _hits(self, normalized: str) -> list[_NoticeMatch]:
        candidates = {
            (notice, last_index + 1 - seed_end)
            for last_index, entries in self._seeds.iter(normalized)
            for notice, seed_end in entries
        }
        hits: list[_NoticeMatch] = []
        for hit in filter(
            None,
            (self._verify(normalized, *candidate) for candidate in sorted(candidates)),
        ):
            # Several seeds can find the same occurrence. Keep the match with the fewest edits.
            if hits and hits[-1].notice == hit.notice and hit.start < hits[-1].end:
                hits[-1] = min(hits[-1], hit, key=lambda match: match.edits)
            else:
                hits.append(hit)
        return sorted(hits)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count of ``text`` and its matches, with fields as in ``SCAN_SCHEMA``."""
        normalized = _normalize_words(text)
        return normalized.count(" ") - 1, list(
            _locate_matches(text, normalized, self._hits(normalized))
        )


def _find_nth_word(text: str, start: int, n: int) -> re.Match:
    return next(islice(_WORD.finditer(text, start), n, None))


def _locate_matches(
    text: str, normalized: str, hits: Sequence[_NoticeMatch]
) -> Iterator[tuple]:
    """Map sorted hits to word indices and offsets in the original text."""
    word_index = normalized_pos = text_pos = 0
    for start, end, edits, notice in hits:
        n_skipped = normalized.count(" ", normalized_pos, start - 1)
        word_index = word_index + n_skipped
        normalized_pos = start - 1
        text_pos = _find_nth_word(text, text_pos, n_skipped).start()
        last_word = _find_nth_word(text, text_pos, normalized.count(" ", start, end))
        yield notice.label, notice.phrase, edits, word_index, text_pos, last_word.end()


@lru_cache(maxsize=4)
def _get_finder(notices: tuple[LicenseNotice, ...]) -> NoticeFinder:
    return NoticeFinder(notices)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NAMES + SHORT_NOTICES
) -> DataFrame:
    """Find all occurrences of ``notices`` in each row, without a shuffle.

    Returns ``doc_id``, ``n_words`` and ``matches`` sorted by position. Each match has the notice's
    ``label`` and ``phrase``, the number of ``edits``, the zero-based index of its first ``word``,
    and ``start`` and ``end`` offsets in code points. Matches of different notices may overlap, but
    matches of the same notice do not; ties on edit distance go to the leftmost match.

    Null or empty texts have no words and no matches, and long texts are not truncated. Duplicate
    rows and null ids are scanned like any other row, extra columns are ignored, and empty input
    gives an empty result.
    """
    notices = tuple(notices)
    # Validate the notices on the driver to fail before a job starts.
    _get_finder(notices)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        n_words, matches = zip(
            *map(_get_finder(notices).scan, batch["text"].to_pylist()), strict=True
        )
        return {"doc_id": batch["doc_id"], "n_words": n_words, "matches": matches}

    return map_chunks(docs.select(doc_id(), sanitize_text()), scan_batch, SCAN_SCHEMA)
