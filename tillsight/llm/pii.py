"""Detect and mask personally identifiable information (PII), including obfuscated identifiers.

Each text is scanned as is, and again after :func:`tillsight.llm.deobfuscation.normalise`.
Matches in the normalised text are mapped back, so all spans are code point offsets into the original.
All scans run in linear time, and no shuffle is required.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillsight.llm.corpus import sanitized_text
from tillsight.llm.deobfuscation import normalise

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)
_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "replacement": pa.string()})
)

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are not retried."""
    # Match the domain first and extend left over the local part to avoid rescanning long runs of letters.
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def spans_in(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, is_obfuscated)`` for each PII match, sorted by kind and then start."""
    is_obfuscated = dict.fromkeys(_find_identifiers(text), False)
    normalised = normalise(text)
    if normalised.steps:
        for kind, start, end in _find_identifiers(normalised.text):
            # A deobfuscated email's top-level domain must start with a letter, to exclude prices like "5 @ 3.50".
            if (
                kind != "email"
                or normalised.text[start:end].rpartition(".")[2][0].isalpha()
            ):
                is_obfuscated.setdefault(
                    (kind, *normalised.source_span(start, end)), True
                )
    return [
        (*span, is_obfuscated[span])
        for span in sorted(
            is_obfuscated, key=lambda span: (PII_KINDS.index(span[0]), span)
        )
    ]


def _build_masks(text: str) -> list[tuple[int, int, str]]:
    masks = []
    for kind, start, end, _ in sorted(
        spans_in(text), key=lambda span: (span[1], -span[2])
    ):
        if masks and start < masks[-1][1]:
            masks[-1] = (masks[-1][0], max(end, masks[-1][1]), masks[-1][2])
        else:
            masks.append((start, end, f"[{kind.upper()}]"))
    return masks


def _mask_text(text: str) -> str:
    parts, prev_end = [], 0
    for start, end, placeholder in _build_masks(text):
        parts += text[prev_end:start], placeholder
        prev_end = end
    return "".join(parts) + text[prev_end:]


def _apply_text_udf(func, return_type: pa.DataType) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), return_type, size=len(texts)
        )

    return scan(sanitized_text())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, exclusive ``end`` and ``disguised`` flag of each identifier.

    Detects email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the
    Luhn check, and international phone numbers of 8 to 15 digits. Spans may overlap. A null or empty
    text has no spans.
    """
    return docs.withColumn("spans", _apply_text_udf(spans_in, _SPANS_TYPE))


def with_masking_edits(docs: DataFrame) -> DataFrame:
    """Add ``edits``: the ``start``, ``end`` and ``replacement`` of each change that masking would make."""
    return docs.withColumn("edits", _apply_text_udf(_build_masks, _EDITS_TYPE))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder that uses the earliest span's kind. A null text stays null.
    """
    masked = _apply_text_udf(_mask_text, pa.string())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
