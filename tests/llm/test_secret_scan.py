"""No credential here is real: each is either synthetic or a published test value for its format."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_ordered_by_id
from usage_ledger.llm import checksums
from usage_ledger.llm.secret_scan import BASE_RULES, SecretScanner, scan_secrets

FRAGMENTS = [
    "PassWord",
    "passwd",
    "secret",
    "ſecret",
    "token",
    "api_key",
    "APIKEY",
    "AKIA",
    "akia",
]
FRAGMENTS += [
    "=",
    " : ",
    '"',
    " ",
    "ABCDEF",
    "0123456789abcdef",
    "7654321",
    "x",
    "😀",
    "\n",
    "\x01" * 32,
]


def written(value, alphabet, length):
    return "".join(
        alphabet[value // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(length))
    )


def registry_token():
    body = "MadeUpForTheTest".ljust(30, "X")
    return f"ghp_{body}{written(zlib.crc32(body.encode()), checksums.BASE62, 6)}"


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return written(int.from_bytes(payload + checksum), checksums.BASE58, 111)


def reference_scan(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(matches, key=lambda secret: secret[1])


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_prefiltered_scan_matches_reference_scan(text):
    assert SecretScanner(BASE_RULES)(text) == reference_scan(text)


def test_minimum_lengths_are_enforced_and_rejected_match_consumes_input():
    scanner = SecretScanner()
    assert scanner(f"token=1234567 AKIA{'Z' * 11} {'a' * 31}") == []
    assert scanner(f"token=12345678 AKIA{'Z' * 12} {'a' * 32}") == [
        ("assign", 0, 14),
        ("access", 15, 31),
        ("hex", 32, 64),
    ]
    assert scanner("secret=token: longenough") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("registry_token", registry_token()),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card", "Card no. 4111 1111 1111 1111"),
        ("iban", "IBAN: GB82 WEST 1234 5698 7654 32"),
    ],
)
def test_detection_requires_valid_checksum(kind, secret):
    scanner = SecretScanner()
    assert scanner(f"é {secret}, it says") == [(kind, 2, 2 + len(secret))]
    assert scanner(secret[:-1] + ("3" if secret[-1] != "3" else "4")) == []


def test_secrets_are_located_by_code_point_offset_and_redacted(stored):
    pem_block = (
        f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 12}\n-----END EC PRIVATE KEY-----"
    )
    texts = [
        f"😀 token = '{'ab' * 20}' and {registry_token()}",
        f"{pem_block}.",
        "nothing",
        None,
        "f" * 300_000,
    ]
    assert collect_ordered_by_id(
        scan_secrets(stored.documents(texts)), "secrets", "redacted_text"
    ) == [
        (
            [("assign", 2, 51), ("hex", 11, 51), ("registry_token", 57, 97)],
            "😀 [SECRET]' and [SECRET]",
        ),
        ([("private_key", 0, len(pem_block))], "[SECRET]."),
        ([], "nothing"),
        ([], None),
        ([("hex", 0, 300_000)], "[SECRET]"),
    ]
