"""License detection by conditional compression.

Candidate blocks are extracted around legal keywords. Each block is diffed word by word against every
template that shares enough words to meet the reporting threshold, and the diff determines whether a finding
is confirmed. The block is also compressed once without a dictionary and once with each of those templates
as a raw Zstandard dictionary. Templates are ranked by bytes saved relative to their own compressed size,
which breaks ties between equally similar templates. No shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillsight.llm.corpus import sanitized_text
from tillsight.llm.license_texts import NAMES, TEMPLATES, Template

_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\W+reserved|permission|redistribut|public\W+domain|warrant|liab(?:le|ility)|software"
    r"|creative\W+commons|\bcc\W?(?:by|0)\b|\bgpl"
)
_KEYWORD_REGEX = re.compile(_KEYWORD_PATTERN, re.IGNORECASE)
_CONTEXT_CHARACTERS = 300

_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W0-9_]+")
_CANONICAL_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "http": "https",
}
_NEGATIONS = frozenset(
    [
        "not",
        "no",
        "non",
        "never",
        "neither",
        "nor",
        "except",
        "without",
        "prohibited",
        "forbidden",
    ]
)
_STOP_WORDS = frozenset(["a", "the", "by", "license", "version"])

# Blocks and templates are a few kilobytes, so small tables keep the cost of about a hundred compressors low.
_COMPRESSION_LEVEL = 6
_COMPRESSION_PARAMS = {
    "min_match": 4,
    "window_log": 16,
    "hash_log": 12,
    "chain_log": 12,
}

_REPORT_THRESHOLD = 0.7
_CONFIRM_THRESHOLD = 0.75

# Longer insertions are treated as an added clause rather than a filled-in name.
_MAX_INSERTED_WORDS = 7

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "form": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add the columns ``findings`` (in text order) and ``licenses`` (sorted, distinct confirmed licenses).

    A finding has the template's ``license`` and ``form``, its ``start`` and exclusive ``end`` in code
    points, ``saved_bytes``, and the word-level ``similarity`` and ``differences``. It is
    ``confirmed`` unless a difference could change the meaning: a number, a negation, a word from a
    license name, or an added clause. Case, punctuation, comment markers and line breaks are ignored.
    Ties between equally similar templates are broken by compression savings, then by template order.
    A null or empty text has no findings.
    """
    if not all(_KEYWORD_REGEX.search(template.text) for template in templates):
        raise ValueError(
            f"a template is only found if its text matches {_KEYWORD_PATTERN}"
        )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates)
        for texts in batches:
            candidate_texts = pc.if_else(
                pc.match_substring_regex(texts, _KEYWORD_PATTERN, ignore_case=True),
                texts,
                "",
            )
            yield pa.array(
                map(scanner.findings, candidate_texts.to_numpy(zero_copy_only=False)),
                _FINDINGS_TYPE,
            )

    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    licenses = F.array_sort(F.array_distinct(confirmed["license"]))
    return docs.withColumn("findings", scan(sanitized_text())).withColumn(
        "licenses", licenses
    )


@dataclass(frozen=True)
class _Match:
    """A template aligned with a passage's words from ``first`` to ``last`` (exclusive)."""

    template: Template
    first: int
    last: int
    saved_bytes: int
    agreeing: int
    similarity: float
    confirmed: bool
    differences: list[tuple[str, str]]


class LicenseScanner:
    """Matches text against license templates, using one compressor per template."""

    def __init__(self, templates: Sequence[Template]):
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS
        )
        self._plain = zstandard.ZstdCompressor(compression_params=params)
        self._wordings = {
            template: _canonicalize(_WORD.findall(template.text))
            for template in templates
        }
        self._primed = {}
        for template, words in self._wordings.items():
            dictionary = zstandard.ZstdCompressionDict(
                _as_bytes(words), dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._primed[template] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        self._sizes = {
            template: self._plain_size(words)
            for template, words in self._wordings.items()
        }
        word_counts = [Counter(words) for words in self._wordings.values()]
        self._occurrences = {
            word: np.array([counts[word] for counts in word_counts])
            for word in set().union(*word_counts)
        }
        self._lengths = np.array([counts.total() for counts in word_counts])
        names = [
            *(template.license for template in templates),
            *(name for aliases in NAMES.values() for name in aliases),
        ]
        self._decisive = (
            _NEGATIONS
            | set(_canonicalize(_WORD.findall(" ".join(names)))) - _STOP_WORDS
        )
        self._overlap = 2 * max(map(len, self._wordings.values()), default=1)

    def ranked(
        self, words: Sequence[str], candidates: Iterable[Template] | None = None
    ) -> list[tuple[Template, int]]:
        """Return each candidate (default: all templates) with the bytes it saves compressing a block, best first.

        The ranking normalizes savings by the template's own compressed size, because a long template saves
        more on any English prose than a one-line notice saves on an exact match.
        """
        block = _as_bytes(words)
        baseline_size = self._plain_size(words)
        templates = self._primed if candidates is None else candidates
        savings = (
            (template, baseline_size - len(self._primed[template].compress(block)))
            for template in templates
        )
        return sorted(savings, key=lambda item: -item[1] / self._sizes[item[0]])

    def findings(self, text: str) -> list[tuple]:
        results = []
        for start, end in _find_candidate_passages(text):
            tokens = list(_WORD.finditer(text, start, end))
            for match in self._matches(_canonicalize(token[0] for token in tokens)):
                span = tokens[match.first].start(), tokens[match.last - 1].end()
                details = (
                    match.saved_bytes,
                    match.similarity,
                    match.confirmed,
                    match.differences,
                )
                results.append(
                    (match.template.license, match.template.form, *span, *details)
                )
        return results

    def _plain_size(self, words: Sequence[str]) -> int:
        return len(self._plain.compress(_as_bytes(words)))

    def _within_reach(self, block: list[str]) -> list[Template]:
        """Return the templates whose similarity upper bound meets the reporting threshold.

        Similarity is twice the number of matching words divided by the total word count of both sides.
        The bound assumes all shared words match with no gaps, so no reportable template is pruned.
        """
        shared_counts = np.zeros_like(self._lengths)
        for word, count in Counter(block).items():
            if word in self._occurrences:
                shared_counts += np.minimum(self._occurrences[word], count)
        upper_bounds = 2 * shared_counts / (self._lengths + shared_counts)
        return [
            template
            for template, bound in zip(self._wordings, upper_bounds.tolist())
            if bound >= _REPORT_THRESHOLD
        ]

    def _matches(self, words: list[str]) -> Iterator[_Match]:
        """Scan a passage in blocks that overlap by more than the longest template, so no match is split."""
        start = 0
        while start < len(words):
            end = min(start + 2 * self._overlap, len(words))
            cutoff = end if end == len(words) else end - self._overlap
            matches = [
                match
                for match in self._matches_in_block(words, start, end)
                if match.first < cutoff
            ]
            yield from matches
            start = max([cutoff, *(match.last for match in matches)])

    def _matches_in_block(self, words: list[str], start: int, end: int) -> list[_Match]:
        """Find the best match in a block, then recursively search the words before and after it."""
        block = words[start:end]
        if not _KEYWORD_REGEX.search(" ".join(block)):
            return []
        candidates = self.ranked(block, self._within_reach(block))
        matches = (
            self._compared(words, start, end, *candidate) for candidate in candidates
        )
        reportable = [
            match for match in matches if match.similarity >= _REPORT_THRESHOLD
        ]
        if not reportable:
            return []
        best = max(
            reportable,
            key=lambda match: (match.agreeing * match.similarity, match.confirmed),
        )
        before, after = (
            self._matches_in_block(words, *span)
            for span in ((start, best.first), (best.last, end))
        )
        return [*before, best, *after]

    def _compared(
        self,
        words: list[str],
        block_start: int,
        block_end: int,
        template: Template,
        saved_bytes: int,
    ) -> _Match:
        expected = self._wordings[template]
        start, end = (
            block_start + offset
            for offset in _find_template_span(expected, words[block_start:block_end])
        )
        # Include a preceding negation, or "Not licensed under ..." would match its template exactly.
        start -= start > block_start and words[start - 1] in _NEGATIONS
        found = words[start:end]
        alignment = SequenceMatcher(None, expected, found, autojunk=False)
        changes = [
            (expected[i1:i2], found[j1:j2])
            for tag, i1, i2, j1, j2 in alignment.get_opcodes()
            if tag != "equal"
        ]
        similarity = alignment.ratio()
        confirmed = similarity >= _CONFIRM_THRESHOLD and not any(
            self._is_material(*change) for change in changes
        )
        matched_word_count = sum(run.size for run in alignment.get_matching_blocks())
        differences = [(" ".join(old), " ".join(new)) for old, new in changes]
        return _Match(
            template,
            start,
            end,
            saved_bytes,
            matched_word_count,
            similarity,
            confirmed,
            differences,
        )

    def _is_material(self, expected: list[str], found: list[str]) -> bool:
        is_added_clause = len(found) - len(expected) > _MAX_INSERTED_WORDS
        return is_added_clause or any(
            word in self._decisive or word[0].isdigit() for word in expected + found
        )


def _canonicalize(words: Iterable[str]) -> list[str]:
    return [
        _CANONICAL_WORDS.get(word, word).removesuffix(".0")
        for word in map(str.lower, words)
    ]


def _as_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_candidate_passages(text: str) -> list[list[int]]:
    """Return the character spans around license keywords, merging overlapping or adjacent spans."""
    passages: list[list[int]] = []
    for keyword in _KEYWORD_REGEX.finditer(text):
        start = max(keyword.start() - _CONTEXT_CHARACTERS, 0)
        end = keyword.end() + _CONTEXT_CHARACTERS
        if passages and start <= passages[-1][1]:
            passages[-1][1] = end
        else:
            passages.append([start, end])
    return passages


def _find_template_span(expected: list[str], block: list[str]) -> tuple[int, int]:
    """Return the span of a block that best aligns with a template, ignoring distant, isolated matches."""
    runs = SequenceMatcher(None, expected, block, autojunk=False).get_matching_blocks()[
        :-1
    ]
    best = (0.0, None, None)
    score = 0.0
    first_run = None
    prev_run = None
    for run in runs:
        if prev_run:
            score -= max((run.b - prev_run.b) - (run.a - prev_run.a), 0) / 2
        if score <= 0:
            score, first_run = 0.0, run
        score, prev_run = score + run.size, run
        if score > best[0]:
            best = score, first_run, run
    _, first_run, last_run = best
    if not runs:
        return 0, 0
    # A single word missing at either end is most likely a substitution, so include the adjacent word.
    start = first_run.b - (first_run.a == 1)
    end = last_run.b + last_run.size + (last_run.a + last_run.size == len(expected) - 1)
    return max(start, 0), min(end, len(block))
