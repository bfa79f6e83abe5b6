"""Transducers that reverse common identifier obfuscations while tracking offsets into the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from urllib.parse import unquote

# Map Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
_HOMOGLYPHS = str.maketrans(
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。",
    "aeijopcsyxABEIJKMHOPCSTX" "aikvopABEZHIKMNOPTYX" "------.",
)
_LETTERS_AS_DIGITS = str.maketrans("oil", "011")

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"
_REPEATS = {"double": 2, "triple": 3}
# These are also common words, so they are only converted in a sequence with an unambiguous number word.
_AMBIGUOUS_NAMES = {"un", "uno", "dos", "null", "sept", "oh"}

# Common top-level domains, used to distinguish an email address from prose after a bare "at" and "dot".
_TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov mil int info biz dev app ai au br ca ch cn co de es eu fr io jp mx nl pl ru uk".split()
)

_ESCAPE = (
    r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(?:commat|period|plus|nbsp);|%40|%2[bBeE]"
)
# Soft hyphens, zero-width characters, variation selectors, and combining underline, strikethrough or enclosing marks.
_INVISIBLE = r"[­​-‏⁠﻿︀-️̲-̸⃝-⃣]"
_NOT_LATIN = r"[^\x00-\x7fÀ-ɏ]"
_DIGIT_NAME_PATTERN = rf"(?:(?:{'|'.join(_REPEATS)}) )?(?:{'|'.join(_DIGITS)})\b"
_GROUPS_OF_FOUR = (
    r"[0-9](?<![0-9]{2})[0-9]{3}([ ._/-]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
)
_BRACKETS = "[({<"


def _obfuscation_pattern(symbol: str, aliases: str) -> str:
    """Build a regex for a symbol or alias between spaces, underscores or brackets, or an alias between hyphens."""
    token = f"(?:{re.escape(symbol)}|{aliases})"
    bracketed = rf"(?: ?{token} ?|[\[({{<] ?{token} ?[\])}}>])[\])}}>] {{0,3}}"
    spaced = rf"\s{{0,2}}(?:(?:{aliases})\s{{1,3}}|[\[({{<]{bracketed})"
    # Start every alternative with a literal so the regex engine can skip other characters quickly.
    prefixed = [
        *(space + spaced for space in " \t\r\n"),
        *(re.escape(bracket) + bracketed for bracket in _BRACKETS),
    ]
    return "|".join(
        [*prefixed, f" {re.escape(symbol)} ", f"_{token}_", f"-(?:{aliases})-"]
    )


# "Point" is a common word, so it only matches before a digit or a top-level domain used in French addresses.
_DOT = _obfuscation_pattern(
    ".", r"dot|punkt|punto|point(?=\W{1,3}(?:[0-9]|(?:com|org|net|fr)\b))"
)
_AT = _obfuscation_pattern("@", "at|ät|arobase|arroba") + "|@ "
_DOMAIN_LABEL = "(?:[a-z0-9]|-(?!dot-)){1,63}+"
_OBFUSCATED_DOMAIN = re.compile(
    rf"(?!(?:a|the|this|that) dot){_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}(?:{_DOT}){_DOMAIN_LABEL}(?:(?:\.|{_DOT}){_DOMAIN_LABEL}){{0,8}}"
)
_PLAIN_DOMAIN = re.compile(rf"(?:{_DOMAIN_LABEL}\.){{1,8}}[a-z]{{2,24}}(?![\w@-]|\.\w)")
_LOCAL_PART_END = re.compile(r"[a-z][._0-9][a-z0-9]*(?<![._])\Z")
_MAX_LOCAL_PART_LENGTH = 64


@dataclass(frozen=True)
class RewriteResult:
    """A transducer's output. Each edit is ``(output_start, output_end, source_start, source_end)``."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its input span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        index = bisect_right(self.edits, position, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[index - 1] if index else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern. Same-length replacements map offsets one-to-one."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> RewriteResult:
        edits = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(self.pattern.sub(replace, text), edits)


def _normalise_character(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return normalised if len(normalised) == 1 and normalised.isascii() else character


def _normalise_characters(match: re.Match) -> str:
    return match[0].translate(
        {ord(character): _normalise_character(character) for character in set(match[0])}
    )


def _words_to_digits(match: re.Match) -> str:
    words = re.split("[ -]", match[0])
    if _AMBIGUOUS_NAMES.issuperset(words):
        return match[0]
    return "".join(
        _DIGITS.get(word, "") * _REPEATS.get(prev_word, 1)
        for prev_word, word in pairwise(["", *words])
    )


def _deobfuscate_at_sign(match: re.Match) -> str:
    """Rewrite the match as "@". A bare "at" must precede a domain, with an email-like domain or local part."""
    text, start, end = match.string, *match.span()
    if match[0].strip().strip("-") != "at":
        return "@"
    obfuscated_domain = _OBFUSCATED_DOMAIN.match(text, end)
    if obfuscated_domain and _is_likely_domain(obfuscated_domain[0]):
        return "@"
    has_domain = obfuscated_domain or _PLAIN_DOMAIN.match(text, end)
    return (
        "@"
        if has_domain
        and _LOCAL_PART_END.search(text, max(0, start - _MAX_LOCAL_PART_LENGTH), start)
        else match[0]
    )


def _is_likely_domain(domain: str) -> bool:
    suffix_tokens = re.split(r"\W+", domain)[1:]
    return any(
        char in domain for char in f"{_BRACKETS}_"
    ) or not _TOP_LEVEL_DOMAINS.isdisjoint(suffix_tokens)


# Homoglyphs are case-sensitive. Words are not, so the word transducers run on lowercased text.
_CHARACTER_TRANSDUCERS = (
    Transducer(re.compile(_ESCAPE), lambda match: html.unescape(unquote(match[0]))),
    Transducer(re.compile(_INVISIBLE), lambda _: ""),
    Transducer(re.compile(f"{_NOT_LATIN}{_NOT_LATIN}*"), _normalise_characters),
)
_WORD_TRANSDUCERS = (
    Transducer(
        re.compile(rf"\b{_DIGIT_NAME_PATTERN}(?:[ -]{_DIGIT_NAME_PATTERN})*"),
        _words_to_digits,
    ),
    Transducer(
        re.compile(r"[0-9][0-9oil]*[0-9]"),
        lambda match: match[0].translate(_LETTERS_AS_DIGITS),
    ),
    Transducer(
        re.compile(_GROUPS_OF_FOUR), lambda match: match[0].replace(match[1], " ")
    ),
    Transducer(re.compile(r"plus(?<!\wplus) ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(_AT), _deobfuscate_at_sign),
    Transducer(re.compile(_DOT), lambda _: "."),
)


@dataclass(frozen=True)
class Normalised:
    """Normalised text. ``steps`` holds the rewrites that changed it, for mapping spans back to the original."""

    text: str
    steps: tuple[RewriteResult, ...] = ()

    def through(self, transducer: Transducer) -> "Normalised":
        step = transducer.apply(self.text)
        return (
            self
            if step.text == self.text
            else Normalised(step.text, (*self.steps, step))
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        for step in reversed(self.steps):
            start, end = step.source_span(start, end)
        return start, end


def normalise(text: str) -> Normalised:
    """Normalise escapes, invisible characters, homoglyphs, spelled or regrouped digits, and "plus", "at" and "dot"."""
    decoded = reduce(Normalised.through, _CHARACTER_TRANSDUCERS, Normalised(text))
    # The dotted capital I is the only character that gets longer when lowercased, which would shift offsets.
    lowercased = Normalised(decoded.text.replace("\u0130", "i").lower(), decoded.steps)
    return reduce(Normalised.through, _WORD_TRANSDUCERS, lowercased)
