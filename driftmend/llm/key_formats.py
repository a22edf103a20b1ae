"""Validate the structure of decoded private keys and signed tokens to rule out false positives."""

import base64
import json

# DER tags.
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
# Encoded OIDs 1.2.840.113549.1.5 and 1.2.840.113549.1.12: password-based encryption.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
# Encoded OIDs 1.2.840.113549.1.12.10.1.1 and .2: PKCS#12 plain and shrouded key bags.
KEY_BAG_OIDS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)
# Block size in bytes for each cipher family that a PEM header may specify.
BLOCK_SIZES = {"AES": 16, "ARIA": 16, "CAMELLIA": 16, "SEED": 16, "DES": 8, "IDEA": 8}
OPENSSH_MAGIC = b"openssh-key-v1\0"
PGP_SECRET_KEY = 5
PGP_KEY_VERSIONS = (b"\3", b"\4", b"\5", b"\6")
MIN_KEY_BYTES = 32
# Valid signature sizes in bytes for each algorithm that a JWT header may specify.
SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(64, 2049)
    ),
}
# No key format nests deeper than this.
MAX_DER_DEPTH = 8


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes on invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), "-_", validate=True
        )
    except ValueError:
        return b""


def from_hex(encoded: str) -> bytes:
    """Decode a hexadecimal string. Return empty bytes on invalid input."""
    try:
        return bytes.fromhex(encoded)
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether all of ``data`` is a PKCS#1, #8 or #12, SEC 1, DSA, OpenSSH or OpenPGP key."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _is_openssh_key(data)
        return _is_der_key(data) if data[0] == SEQUENCE else _is_pgp_key(data)
    except (ValueError, IndexError):
        return False


def is_encrypted_key(cipher: str, iv: bytes, data: bytes) -> bool:
    """Return whether ``iv`` is one block of a known ``cipher`` and ``data`` is block-aligned."""
    block_size = BLOCK_SIZES.get(cipher.partition("-")[0])
    return (
        len(iv) == block_size
        and len(data) >= MIN_KEY_BYTES
        and len(data) % block_size == 0
    )


def is_signed_token(header: bytes, claims: bytes, signature: bytes) -> bool:
    """Return whether the JWT header specifies a known algorithm and the signature size matches."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return bool(claims) and len(signature) in SIGNATURE_SIZES.get(str(algorithm), [])


def _is_der_key(data: bytes) -> bool:
    ((tag, fields),) = _parse_der_elements(data)
    if tag != SEQUENCE or len(fields) < 2:
        return False
    tags, values = zip(*fields)
    if tags == (SEQUENCE, OCTET_STRING):
        return _get_algorithm_oid(values[0]).startswith(PBE_OID_PREFIXES)
    if tags[:2] == (INTEGER, SEQUENCE) and values[0] == b"\3":
        return any(oid in data for oid in KEY_BAG_OIDS)
    if tags[0] != INTEGER or values[0] not in (b"\0", b"\1"):
        return False
    is_pkcs8 = tags[1:3] == (SEQUENCE, OCTET_STRING) and bool(
        _get_algorithm_oid(values[1])
    )
    is_ec_key = tags[1] == OCTET_STRING and values[0] == b"\1" and len(values[1]) >= 20
    is_rsa_or_dsa = tags[:9] == (INTEGER,) * 9 or tags == (INTEGER,) * 6
    return is_pkcs8 or is_ec_key or is_rsa_or_dsa


def _get_algorithm_oid(identifier: list) -> bytes:
    return identifier[0][1] if identifier and identifier[0][0] == OBJECT_ID else b""


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Recursively parse ``data`` into (tag, content) pairs, which must consume it exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset += n_length_bytes
        if offset + length > len(data) or depth > MAX_DER_DEPTH:
            raise ValueError("An element overruns its parent")
        content = data[offset : offset + length]
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, depth + 1)
                    if tag & DER_CONSTRUCTED_BIT
                    else content
                ),
            )
        )
        offset += length
    return elements


def _is_openssh_key(data: bytes) -> bool:
    """Check for three cipher/KDF strings, a key count of one, and public and private sections."""

    def skip_strings(offset: int, n_strings: int) -> int:
        for _ in range(n_strings):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_strings(len(OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[count_offset : count_offset + 4])
    return n_keys == 1 and skip_strings(count_offset + 4, 2) == len(data)


def _is_pgp_key(data: bytes) -> bool:
    """Return whether ``data`` consists of complete OpenPGP packets, starting with a secret key."""
    tag, start, end = _parse_pgp_packet(data, 0)
    version = data[start : start + 1]
    if (
        tag != PGP_SECRET_KEY
        or version not in PGP_KEY_VERSIONS
        or end - start < MIN_KEY_BYTES
    ):
        return False
    while end < len(data):
        _, _, end = _parse_pgp_packet(data, end)
    return end == len(data)


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the tag, body start and body end of the packet at ``offset`` (RFC 9580, 4.2)."""
    header = data[offset]
    length_byte = data[offset + 1]
    if header >> 6 == 0b10 and header & 3 != 3:
        start = offset + 1 + (1 << (header & 3))
        return (
            header >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start]),
        )
    if header >> 6 != 0b11 or 224 <= length_byte < 255:
        raise ValueError("Not a packet of a stated length")
    if length_byte < 192:
        start, length = offset + 2, length_byte
    elif length_byte < 224:
        start = offset + 3
        length = (length_byte - 192) * 256 + data[offset + 2] + 192
    else:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return header & 0x3F, start, start + length
