"""Detect and redact credentials in text.

Aho-Corasick matches the keywords of all rules at once. A rule's regular expression runs only at its keyword
matches, anchored at the start of the keyword. If the rule has a checksum, the match must also pass it.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from usage_ledger.llm import checksums
from usage_ledger.llm.batches import make_row_udf
from usage_ledger.llm.documents import expand_struct
from usage_ledger.llm.spans import merge_spans, replace_spans

# A bare digest has no keyword, so this pseudo-keyword is matched against a text mask that maps every hex digit to 0x01.
HEX_RUN_MASK = "\x01" * 32
_HEX_MASK_TABLE = bytes(chr(byte) in "0123456789abcdef" for byte in range(256))

_SECRET_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_RESULT_TYPE = pa.struct(
    [("secrets", pa.list_(_SECRET_TYPE)), ("redacted_text", pa.string())]
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every match of ``pattern`` must begin with one of the ASCII ``keywords`` (case-insensitive).

    The ``value`` group, or the whole match if there is none, must be at least ``min_length`` long and pass ``checksum``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None

    def accepts(self, match: re.Match) -> bool:
        """Return whether a pattern match passes the length and checksum checks."""
        value = match.groupdict().get("value", match[0])
        return len(value) >= self.min_length and (
            self.checksum is None or self.checksum(value)
        )


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", (HEX_RUN_MASK,), "[0-9a-f]+", min_length=32),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        checksum=checksums.has_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        r"\b[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        checksum=checksums.has_base58_check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        checksum=checksums.has_bech32_check,
    ),
    SecretRule(
        "card",
        ("card", "visa", "mastercard", "amex"),
        r"(?i)\b(card|visa|mastercard|amex)\D{1,20}(?P<value>[2-6]\d{3}([ -]?\d){11,12})\b",
        checksum=checksums.has_luhn_digit,
    ),
    SecretRule(
        "iban",
        ("IBAN",),
        r"\b(?i:iban)\W{1,4}(?P<value>[A-Z]{2}\d\d( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?)\b",
        checksum=checksums.has_iban_digits,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----(?P<value>[A-Za-z0-9+/=\s]+)(-----END ([A-Z]+ )?PRIVATE KEY-----)?",
        min_length=64,
    ),
)


class SecretScanner:
    """Scans text for secrets that match the given rules."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rule_indices_by_keyword = defaultdict(list, {HEX_RUN_MASK: []})
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_indices_by_keyword[keyword.lower()].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rule_indices_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def _keyword_hits(self, text: str) -> list[tuple[int, int]]:
        """Return (start, rule index) for each keyword match. Both text views preserve code point offsets."""
        ascii_bytes = text.encode("ascii", "replace")
        return sorted(
            (last_index + 1 - length, rule_index)
            for view in (ascii_bytes.lower(), ascii_bytes.translate(_HEX_MASK_TABLE))
            for last_index, (length, rule_indices) in self._keywords.iter(view.decode())
            for rule_index in rule_indices
        )

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start and then by rule order."""
        secrets, resume_at = [], [0] * len(self._rules)
        for start, rule_index in self._keyword_hits(text):
            rule, pattern = self._rules[rule_index]
            if start >= resume_at[rule_index] and (match := pattern.match(text, start)):
                resume_at[rule_index] = match.end()
                if rule.accepts(match):
                    secrets.append((rule.kind, *match.span()))
        return secrets


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Add a ``secrets`` column and a ``redacted_text`` column with secrets replaced by ``mask``. Does not shuffle.

    Each secret has a ``kind`` and the ``start`` and ``end`` of its whole match in code points. Each rule takes its
    leftmost non-overlapping matches and then drops those that fail validation; different kinds may overlap.
    Text without secrets, including null, is unchanged. Results depend only on the text, so duplicate rows get
    identical results. Existing columns with either name are overwritten.
    """
    scanner = SecretScanner(rules)

    def scan_and_redact(text: str) -> tuple:
        secrets = scanner(text)
        return secrets, (
            replace_spans(text, merge_spans(secret[1:] for secret in secrets), mask)
            if secrets
            else None
        )

    scanned_df = expand_struct(
        documents, make_row_udf(scan_and_redact, _RESULT_TYPE)("text")
    )
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))
