import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id, generate_prose
from usage_ledger.errors import ConfigurationError
from usage_ledger.llm import byte_bpe
from usage_ledger.llm.byte_bpe import (
    TOKENIZER_DIR_ENV_VAR,
    RANK_FILE,
    decode_tokens,
    encode_texts,
    load_tokenizer,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\x1c",
    "'",
    "'s",
    "'LL",
    "the",
    "é",
]
FRAGMENTS += ["漢", "😀", "12", "½", "\n", "==", ".", "\u2003", "…", "\u1680", "\x7f"]


@pytest.fixture(scope="module")
def by_ranks():
    lines = Path(os.environ[TOKENIZER_DIR_ENV_VAR], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture
def texts(generator):
    random_texts = [
        "".join(generator.choices(FRAGMENTS, k=generator.randint(1, 14)))
        for _ in range(3000)
    ]
    return [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 999,
        "a" * 5000,
        generate_prose(generator, 300, "ru"),
    ]


def test_token_ids_match_tiktoken_and_round_trip(stored, tokenizer, by_ranks, texts):
    result_df = decode_tokens(
        encode_texts(stored.documents(texts), tokenizer), tokenizer
    )
    expected = [
        (by_ranks(text or ""), (text or "").encode(), text or "") for text in texts
    ]
    assert (
        collect_ordered_by_id(result_df, "token_ids", "decoded_bytes", "decoded_text")
        == expected
    )


def test_offsets_match_full_text_encoding(stored, tokenizer, texts):
    actual = collect_ordered_by_id(
        encode_texts(stored.documents(texts), tokenizer), "token_starts", "token_ends"
    )
    assert [list(zip(*offsets)) for offsets in actual] == [
        tokenizer.encode(text or "").offsets for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 30])
def test_chunk_cache_does_not_change_token_ids(
    tokenizer, by_ranks, texts, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", remembered_bytes)
    encoder = byte_bpe._CachingEncoder(tokenizer)
    for batch in (texts[:500], texts[400:900], texts[:10], [""]):
        assert encoder(pa.array(batch))[0].to_pylist() == list(map(by_ranks, batch))


def test_decode_handles_truncated_characters_and_unknown_ids(
    stored, tokenizer, by_ranks
):
    ids = by_ranks("a漢")
    assert len(ids) > 2
    id_sequences = [ids, ids[:-1], [ids[0], -1, None, 10**6], [], None]
    tokens_df = stored(
        pa.schema({"doc_id": "int64", "token_ids": pa.list_(pa.int32())}),
        enumerate(id_sequences),
        files=1,
    )
    decoded_df = decode_tokens(tokens_df, tokenizer)
    assert collect_ordered_by_id(decoded_df, "decoded_text") == [
        "a漢",
        "a\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert collect_ordered_by_id(decoded_df, "decoded_bytes")[1] == "a漢".encode()[:-1]


def test_missing_tokenizer_dir_env_var_raises_configuration_error(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ConfigurationError, match=TOKENIZER_DIR_ENV_VAR):
        load_tokenizer()
