"""License scans by conditional compression.

A block of text that holds a license shrinks when that license's wording is the compressor's dictionary. So the blocks
around cue words are compressed once per template, the templates are ranked by the bytes they save, and those that save
enough are aligned with the block word by word. Only that alignment confirms a license, and it tells what differs.
"""

import collections
import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.compression import make_dictionary_compressor
from tallymill.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from tallymill.llm.texts import passthrough_columns, map_texts

# Every template holds one of these, so only the text around them needs a closer look.
CUE_PATTERN = "licen[cs]e|copyright|permi(?:ssion|tted)|redistribut|reserved|public\\s+domain|commons|cc0|cc\\W+by"
# The share of a template's words that may be missing or added. Wordings of under ten words must so match exactly.
TOLERANCE = 0.1

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
# Words that make another license of a wording, or none, when they are added or missing. So does a missing number.
_CRITICAL_WORDS = frozenset(
    "not no never non only lesser affero noncommercial commercial".split()
)
# A "not" so close before a wording denies it, as in "not released under".
_NEGATION_WINDOW_WORDS = 2
# A template is aligned with a block if it saves this share of what it saves on its own wording.
_WINNING_SHARE = 0.4
_MIN_CONTEXT_RADIUS = 128
# With these settings literals stay uncoded, so that savings count matched bytes and not letter frequencies.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "window_log": 17,
    "hash_log": 14,
    "min_match": 7,
}
_FINDINGS_SCHEMA = """
    findings array<struct<
        license: string, terms: string, start: bigint, stop: bigint, saved_bytes: int,
        missing: array<string>, added: array<string>
    >>
"""


class Finding(NamedTuple):
    license: str
    terms: str
    start: int
    stop: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
    tolerance: float = TOLERANCE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``findings`` in each whole ``text``, their distinct ``licenses``, and the strictest of their ``terms``.

    A finding has the license, its range of code points in the text, the bytes that its template saved, and the words
    that are ``missing`` or ``added``; case, punctuation and line breaks do not count. Where wordings overlap, the one
    that explains most words wins, and of equals the earlier template. A null or empty text has no findings and null
    ``terms``. Every row gets its own result. ``keep`` names the columns to pass on, by default all but those replaced.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("tolerance must be at least 0 and below 1")
    for template in templates:
        if template.terms not in TERMS or not re.search(
            cues, template.wording, re.IGNORECASE
        ):
            raise ValueError(
                f"the template of {template.license} needs known terms, and a cue in its wording"
            )
    kept = passthrough_columns(docs, keep, ["findings", "licenses", "terms"])
    scanned = map_texts(
        docs, lambda: LicenseScanner(templates, cues, tolerance), _FINDINGS_SCHEMA, kept
    )
    found = F.col("findings")
    present = F.filter(
        F.lit(list(TERMS)), lambda terms: F.array_contains(found["terms"], terms)
    )
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(found["license"])),
            "terms": F.try_element_at(present, F.lit(-1)),
        }
    )


class LicenseScanner:
    """The scan inside a task."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, tolerance: float
    ):
        self._templates = templates
        self._cues = re.compile(cues, re.IGNORECASE)
        self._tolerance = tolerance
        self._words = [
            _WORD_PATTERN.findall(template.wording.lower()) for template in templates
        ]
        wordings = [_encode_words(words) for words in self._words]
        self._size_alone = make_dictionary_compressor(b"", _ZSTD_PARAMS)
        self._size_given = [
            make_dictionary_compressor(wording, _ZSTD_PARAMS) for wording in wordings
        ]
        own_savings = [
            self._size_alone(text) - size(text)
            for text, size in zip(wordings, self._size_given)
        ]
        self._needed = _WINNING_SHARE * np.array(own_savings)
        # A template gets blocks of about its own length, in which its saving stands out from the noise. Comment marks
        # and indentation may stretch a wording to twice that length.
        self._by_reach = collections.defaultdict(list)
        for number, wording in enumerate(wordings):
            self._by_reach[
                max(_MIN_CONTEXT_RADIUS, 2 << len(wording).bit_length())
            ].append(number)

    def __call__(self, texts: pa.StringArray) -> tuple[list[list[Finding]]]:
        cued = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        ).to_pylist()
        return (
            [
                self._findings(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cued)
            ],
        )

    def _findings(self, text: str) -> list[Finding]:
        cues = [cue.start() for cue in self._cues.finditer(text)]
        confirmed = [
            finding
            for reach, numbers in self._by_reach.items()
            for start, stop in _candidate_ranges(cues, reach)
            for finding in self._confirmed(
                list(_WORD_PATTERN.finditer(text, start, stop)), numbers
            )
        ]
        findings, claimed = [], np.zeros(len(text), bool)
        for *_, finding in sorted(confirmed):
            if not claimed[finding.start : finding.stop].any():
                claimed[finding.start : finding.stop] = True
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)

    def _confirmed(
        self, places: list[re.Match], numbers: list[int]
    ) -> Iterator[tuple[int, int, Finding]]:
        """The findings in a block, each after a sort key by which the better of two overlapping ones comes first."""
        words = [place[0].lower() for place in places]
        block = _encode_words(words)
        size_alone = self._size_alone(block)
        ranking = sorted(
            (
                (size_alone - self._size_given[number](block), number)
                for number in numbers
            ),
            reverse=True,
        )
        for saved, number in ranking:
            if saved < self._needed[number]:
                continue
            license, terms, _ = self._templates[number]
            wording = self._words[number]
            unclaimed = list(words)
            while alignment := _align_words(
                wording, unclaimed, int(self._tolerance * len(wording))
            ):
                first, last, missing, added = alignment
                unclaimed[first : last + 1] = [""] * (last + 1 - first)
                denied = "not" in words[max(first - _NEGATION_WINDOW_WORDS, 0) : first]
                altered = _CRITICAL_WORDS.intersection(missing + added) or any(
                    word[0].isdigit() for word in missing
                )
                if not denied and not altered:
                    span = places[first].start(), places[last].end()
                    explained = len(wording) - 2 * len(missing) - len(added)
                    yield -explained, number, Finding(
                        license, terms, *span, saved, missing, added
                    )


def _candidate_ranges(cues: list[int], reach: int) -> Iterator[tuple[int, int]]:
    """Ranges of bounded length, such that all text within ``reach`` of a cue lies in one of them."""
    for _, near in itertools.groupby(cues, lambda cue: cue // reach):
        near = list(near)
        yield max(near[0] - reach, 0), near[-1] + reach


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _align_words(
    wording: list[str], words: list[str], allowed: int
) -> tuple[int, int, list[str], list[str]] | None:
    """The first and last of the ``words`` that best match a ``wording``, and the words missing and added in between.

    None if more than ``allowed`` words differ.
    """
    if len(set(wording).difference(words)) > allowed:
        return None
    numbers = {word: number for number, word in enumerate(wording)}
    text = np.array([numbers.get(word, -1) for word in words], np.int64)
    steps = np.arange(len(words) + 1)
    # Row by row, the fewest words to drop from both sides so that the wording so far ends at each place of the text.
    costs = [np.zeros(len(words) + 1, np.int64)]
    for word in wording:
        row = costs[-1] + 1
        row[1:] = np.where(text == numbers[word], costs[-1][:-1], row[1:])
        costs.append(np.minimum.accumulate(row - steps) + steps)
        if costs[-1].min() > allowed:
            return None
    stop = place = int(costs[-1].argmin())
    done, missing, added = len(wording), [], []
    while done:
        if (
            place
            and wording[done - 1] == words[place - 1]
            and costs[done][place] == costs[done - 1][place - 1]
        ):
            done, place = done - 1, place - 1
        elif costs[done][place] == costs[done - 1][place] + 1:
            done -= 1
            missing.append(wording[done])
        else:
            place -= 1
            added.append(words[place])
    return place, stop - 1, missing[::-1], added[::-1]
