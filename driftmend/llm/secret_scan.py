"""Detect credentials in text by regex matching and by decoding and parsing candidates.

A long base64 string is usually an image, a certificate or a hash. It is reported only if its
decoded bytes parse as a private key or a signed token, or are text that contains one.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftmend.llm.corpus import text_or_empty, split_text_batches
from driftmend.llm.key_formats import (
    from_base64,
    from_hex,
    is_encrypted_key,
    is_private_key,
    is_signed_token,
)

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
# Maps each kind to (regex that captures the secret, minimum secret length).
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
ARMORED_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
ESCAPED_NEWLINE_PATTERN = re.compile(r"\\{1,2}[rn]")
CIPHER_HEADER_PATTERN = re.compile(
    r"Proc-Type: ?4,ENCRYPTED\s++DEK-Info: ?([A-Z0-9-]++),([0-9A-Fa-f]++)"
)
# Non-payload content of an armored block: header lines, checksum and whitespace.
ARMOR_METADATA_PATTERN = re.compile(
    r"^[ \t]*+[A-Za-z-]++: .*|(?<=\s)=[A-Za-z0-9+/]{4}|\s", re.MULTILINE
)
JWT_PATTERN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{10,}+)=*\.([\w-]++)=*\.([\w-]{40,}+)=*", re.ASCII
)
BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# Matches a superset of what the patterns above detect. Arrow evaluates it in linear time.
PREFILTER_PATTERN = (
    ASSIGNMENT_PATTERN + r"|AKIA|[0-9a-f]{16}|-----BEGIN |[A-Za-z0-9+/_-]{40}"
)

FINDINGS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


class Span(NamedTuple):
    """The location of a secret as zero-based code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start, then :data:`KINDS` order.

    An assignment's span runs from its keyword to the end of its value. Spans of different kinds
    may overlap. Returns one row per input row, including duplicates and rows with a null id. Null
    or empty text has no spans, and long text is never truncated. Does not shuffle.
    """
    schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            spans: list[Sequence[Span]] = [[]] * len(batch)
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
            ):
                spans[row_idx] = find_secrets(batch["text"][row_idx].as_py())
            yield pa.record_batch([batch["doc_id"], spans], schema)

    text_col = F.make_valid_utf8(text_or_empty()).alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), text_col).mapInArrow(
        scan_partition, FINDINGS_SCHEMA
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the ``spans`` whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format ``spans`` as comma-separated ``kind:start:end``. Safe to log: omits secret values."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in ``text``, sorted as in :func:`scan_secrets`."""
    pattern_spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_spans, *_find_confirmed_secrets(text)],
        key=lambda s: (s.start, KINDS.index(s.kind)),
    )


def _find_confirmed_secrets(text: str) -> Iterator[Span]:
    covered = bytearray(len(text))
    for pattern, classify in (
        (ARMORED_BLOCK_PATTERN, _classify_armored_block),
        (JWT_PATTERN, _classify_token),
        (BASE64_PATTERN, _classify_encoded_string),
    ):
        for match in pattern.finditer(text):
            if not covered[match.start()] and (kind := classify(match)):
                covered[match.start() : match.end()] = b"\1" * len(match[0])
                yield Span(kind, *match.span())


def _classify_armored_block(match: re.Match) -> str | None:
    body = ESCAPED_NEWLINE_PATTERN.sub("\n", match[2]).replace("\\/", "/")
    cipher = CIPHER_HEADER_PATTERN.search(body)
    payload = from_base64(
        ARMOR_METADATA_PATTERN.sub("", body[cipher.end() :] if cipher else body)
    )
    if cipher and match[1].endswith("PRIVATE KEY"):
        return (
            "private_key"
            if is_encrypted_key(cipher[1], from_hex(cipher[2]), payload)
            else None
        )
    return "private_key" if is_private_key(payload) else None


def _classify_token(match: re.Match) -> str | None:
    return (
        "signed_token" if is_signed_token(*map(from_base64, match.groups())) else None
    )


def _classify_encoded_string(match: re.Match) -> str | None:
    """Classify a hex or base64 string recursively. Terminates because decoding shrinks the input."""
    for decoded in (from_hex(match[0]), from_base64(match[0])):
        if is_private_key(decoded):
            return "private_key"
        if decoded.isascii() and (
            nested_span := next(_find_confirmed_secrets(decoded.decode()), None)
        ):
            return nested_span.kind
    return None
