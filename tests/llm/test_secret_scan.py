"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftmend.llm import queries
from driftmend.llm.key_formats import is_private_key, is_signed_token
from driftmend.llm.secret_scan import find_secrets, scan_secrets
from tests.comparing import get_data_dir
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, load_sample_rows, sort_rows
from tests.samples import values


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes) -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header: object, n_signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfb" * n_signature_bytes,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_keystore(bag_oid: str) -> bytes:
    safe_contents = encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, bytes.fromhex(bag_oid)),
            encode_der(0xA0, encode_der(4, b"\xc3" * 64)),
        ),
    )
    content_info = encode_der(
        0x30,
        encode_der(6, bytes.fromhex("2a864886f70d010701")),
        encode_der(0xA0, encode_der(4, safe_contents)),
    )
    return encode_der(0x30, encode_der(2, b"\3"), content_info)


PGP_BODY = b"\4" + b"\xc3" * 87
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2 = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "rsa": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, b"\x55" * 40)] * 8),
    "dsa": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, b"\x55" * 40)] * 5),
    "elliptic": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, b"\xc3" * 32),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "pkcs8": encode_der(
        0x30, encode_der(2, b"\0"), ED25519, encode_der(4, encode_der(4, b"\xc3" * 32))
    ),
    "encrypted": encode_der(0x30, PBES2, encode_der(4, b"\xc3" * 64)),
    "openssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_ssh_strings(b"none", b"none", b""),
        encode_ssh_strings(b"\xc3" * 51, b"\xc3" * 136),
    ),
    "key store": make_keystore("2a864886f70d010c0a0102"),
    "pgp, legacy length": b"\x95\0\x58" + PGP_BODY,
    "pgp, one-byte length": b"\xc5\x58" + PGP_BODY,
    "pgp, two-byte length": b"\xc5\xc0\x48" + PGP_BODY * 3,
    "pgp, five-byte length": b"\xc5\xff\0\0\0\x58" + PGP_BODY,
}
PUBLIC_KEY = encode_der(0x30, ED25519, encode_der(3, b"\0" + b"\xc3" * 32))


def find_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in find_secrets(text)
        if "_" in span.kind
    ]


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    name_pattern = "(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            rf"""(?ai){name_pattern}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("name", KEYS)
def test_detects_private_key_in_every_encoding(name):
    key = KEYS[name]
    pem = encode_pem("PRIVATE KEY", key)
    for encoded in (pem, json.dumps(pem)[1:-1], b64(key), key.hex(), b64(pem.encode())):
        assert find_confirmed_secrets(f"é😀 {encoded} end") == [
            ("private_key", encoded)
        ]


@pytest.mark.parametrize("name", KEYS)
def test_ignores_truncated_or_padded_keys(name):
    key = KEYS[name]
    assert not any(is_private_key(key[:length]) for length in range(len(key)))
    assert find_confirmed_secrets(encode_pem("PRIVATE KEY", key + b"\0")) == []


def test_ignores_data_resembling_private_keys():
    inner_overrun = encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, b"\x06\x09\x2b"),
        encode_der(4, b"\xc3" * 34),
    )
    for data in (
        PUBLIC_KEY,
        inner_overrun,
        hashlib.sha512().digest(),
        b"plain words " * 9,
    ):
        assert (
            find_confirmed_secrets(
                f"{b64(data)} {encode_pem('PRIVATE KEY', data)} {data.hex()}"
            )
            == []
        )


def test_ignores_public_pgp_keys_and_certificate_only_keystores():
    for data in (b"\xc6\x58" + PGP_BODY, make_keystore("2a864886f70d010c0a0103")):
        assert (
            find_confirmed_secrets(
                f"{b64(data)} {encode_pem('PGP PRIVATE KEY BLOCK', data)}"
            )
            == []
        )


def test_detects_armored_key_with_headers_checksum_and_escapes():
    packets = (
        KEYS["pgp, one-byte length"] + b"\xcd\x06nobody" + b"\xc2\x09" + b"\xff" * 9
    )
    block = encode_pem("PGP PRIVATE KEY BLOCK", packets).replace(
        "-----END", "=AbCd\n-----END"
    )
    block = block.replace("-----\n", "-----\nComment: made-up, not a key\n\n")
    escaped = json.dumps(block)[1:-1]
    for encoded in (
        block,
        block.replace("\n", "\r\n    "),
        escaped,
        escaped.replace("/", "\\/"),
    ):
        assert find_confirmed_secrets(f"key: {encoded}") == [("private_key", encoded)]


def test_encrypted_key_must_match_cipher_block_size():
    def make_encrypted_pem(cipher: str, n_iv_bytes: int, n_bytes: int) -> str:
        header = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'C3' * n_iv_bytes}\n\n"
        return encode_pem("RSA PRIVATE KEY", b"\xc3" * n_bytes).replace(
            "-\n", f"-\n{header}"
        )

    for valid_pem in (
        make_encrypted_pem("AES-128-CBC", 16, 128),
        make_encrypted_pem("DES-EDE3-CBC", 8, 120),
    ):
        for encoded in (valid_pem, valid_pem.replace("\n", " ")):
            assert find_confirmed_secrets(encoded) == [("private_key", encoded)]
    for invalid_args in [
        ("AES-128-CBC", 16, 120),
        ("AES-128-CBC", 8, 128),
        ("OTHER-CBC", 16, 128),
    ]:
        assert find_confirmed_secrets(make_encrypted_pem(*invalid_args)) == []


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    for valid_jwt in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert find_confirmed_secrets(f"Bearer {valid_jwt}.") == [
            ("signed_token", valid_jwt)
        ]
    for header, n_signature_bytes in [
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"alg": [1, 2]}, 32),
    ]:
        assert find_confirmed_secrets(make_jwt(header, n_signature_bytes)) == []


@settings(deadline=None, database=None)
@given(st.binary(max_size=60))
def test_parsers_handle_arbitrary_bytes(data):
    for candidate in (
        data,
        encode_der(0x30, data),
        b"openssh-key-v1\0" + data,
        b"\xc5" + data,
    ):
        assert is_private_key(candidate) in (True, False)
    assert not is_signed_token(data, data, data)


def test_spark_scan_matches_local_search(spark):
    texts = [
        "token=secret: abcdefghijklmnop",
        "😀 API_KEY' = '0123456789abcdef0' passwd:short ſecret=abcdefghijklmnop",
        "AKIA0123456789ABC AKIA0123456789ABCD 0123456789abcde",
        "word " * 100_000 + b64(KEYS["pkcs8"]),
        make_jwt({"alg": "ES256"}, 64),
        encode_pem("EC PRIVATE KEY", KEYS["elliptic"]),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = values(scan_secrets(make_corpus(spark, rows)))
    assert actual == sort_rows(
        (doc_id, find_secrets(text or "")) for doc_id, text in rows
    )
    for (_, spans), text in zip(actual, texts):
        assert [span for span in spans if "_" not in span.kind] == pattern_spans(text)
    assert [len(spans) for _, spans in actual[:6]] == [0, 2, 1, 1, 1, 1]
    assert scan_secrets(make_corpus(spark, [])).isEmpty()


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    # Fake credentials, each with its expected counts by kind and expected spans.
    cases = [
        ("password=ghijklmnopqr", (1, 0, 0), "assign:0:21"),
        ("password = ghijklmnopq", (0, 0, 0), ""),
        ('😀 "Api_Key" : "0123456789abcdef"', (1, 0, 1), "assign:3:31,hex:15:31"),
        ("TOKEN=AKIAGHIJKLMNOPQRST", (1, 1, 0), "assign:0:24,access:6:24"),
        ("0123456789abcdeapikey:ghijklmnopqr", (1, 0, 1), "hex:0:16,assign:15:34"),
    ]
    documents_df = make_corpus(spark, enumerate(text for text, _, _ in cases))
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert values(queries.secret_scan(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
            0,
        )
        for doc_id, (_, counts, serialized_spans) in enumerate(cases)
    ]


def test_query_returns_counts_and_digest_of_pattern_matches(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = pattern_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
            0,
        )

    actual = values(queries.secret_scan(spark, get_data_dir("sf0.01")))
    assert actual == [
        build_expected_row(*row)
        for row in sorted(load_sample_rows("documents", "doc_id", "text"))
    ]
