"""Checksum validation for keys and account numbers, used to rule out false-positive pattern matches."""

import hashlib
import string
import zlib
from functools import reduce

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0IOl")
# Bech32 alphabet and generator coefficients (BIP 173).
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Check whether the last six characters are the Base62 CRC-32 of the payload between the prefix and checksum."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_check(key: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes(
        len(key) - len(key.lstrip(BASE58[0])) + (value.bit_length() + 7) // 8, "big"
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    """Check whether a key of the form ``<prefix>1<data>`` has a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        overflow, remainder = divmod(remainder << 5 | value, 1 << 30)
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: str) -> bool:
    """Check whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_iban_digits(account: str) -> bool:
    """Check whether an IBAN has valid mod-97 check digits."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )
