"""Byte-level BPE over Arrow batches, using the ``tokenizers`` library.

The library maps the 256 byte values to printable characters and pre-tokenizes with the standard byte-level regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Most pre-token boundaries can be detected from the adjacent bytes. Texts are split into chunks at those boundaries,
and each task caches the results to avoid re-encoding duplicate chunks.
"""

import base64
import itertools
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from usage_ledger.errors import ConfigurationError
from usage_ledger.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    from_byte_buffer,
    slice_by_size,
)
from usage_ledger.llm.documents import temp_column_name, expand_struct

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"
TEXT_BYTES_PER_BATCH = 1 << 20
CHUNK_BYTES_PER_BATCH = 16 << 10
TOKENS_PER_BATCH = 1 << 20
REMEMBERED_BYTES = 64 << 20

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in string.punctuation for byte in range(256)])
# In UTF-8, every non-ASCII whitespace character starts with one of these four lead bytes.
_IS_VISIBLE_START_BYTE = np.array(
    [byte > ord(" ") and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_TOKEN_TYPE = pa.struct(
    [("id", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
)
_TOKEN_COLUMNS = ["token_ids", "token_starts", "token_ends"]


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, itertools.count(256))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


def load_tokenizer(rank_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file with one base64 token and its rank per line.

    Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``. Two tokens merge if their concatenation is in the vocabulary,
    lowest rank first. There are no special tokens.
    """
    if rank_file is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigurationError(
            f"name a rank file, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {RANK_FILE}"
        )
    fields = (
        Path(rank_file or Path(os.environ[TOKENIZER_DIR_ENV_VAR], RANK_FILE))
        .read_bytes()
        .split()
    )
    byte_to_char = bytes_to_unicode()
    tokens = (
        base64.b64decode(token).decode("latin-1").translate(byte_to_char)
        for token in fields[::2]
    )
    ranks = dict(zip(tokens, map(int, fields[1::2])))
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of pre-token boundaries where splitting doesn't change any other pre-token."""
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_alphanumeric = _IS_ALPHANUMERIC.take(data)
    is_punctuation = _IS_PUNCTUATION.take(data)
    after_visible = np.roll(is_alphanumeric | is_punctuation, 1)
    before_visible = np.roll(_IS_VISIBLE_START_BYTE.take(data), -1)
    before_visible[text_offsets[text_offsets > 0] - 1] = False

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (is_space & before_visible) | (
        (is_space | is_newline) & after_visible
    )
    is_boundary[1:-1] |= is_alphanumeric[:-1] & is_punctuation[1:]
    is_boundary[1:] |= is_newline & after_visible & before_visible
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingEncoder:
    """Encodes slices of texts using a size-bounded cache of chunks and their tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        """Clear the chunk cache."""
        self._chunks, self._tokens = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(_TOKEN_TYPE)
        )

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.fromiter(itertools.chain.from_iterable(encoding.offsets), np.int32)
        columns = [np.array(encoding.ids, np.int32), offsets[::2], offsets[1::2]]
        list_offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(columns, fields=list(_TOKEN_TYPE))
        )

    def _tokens_of(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._tokens.nbytes > REMEMBERED_BYTES:
            self.forget()
        distinct = chunks.dictionary_encode()
        # Probing the incoming chunks with the cached ones needs a much smaller hash table than the reverse.
        matches = pc.index_in(self._chunks, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        encoded = [
            self._encode_new(misses[rows])
            for rows in slice_by_size(pc.binary_length(misses), CHUNK_BYTES_PER_BATCH)
        ]
        self._chunks, self._tokens = pa.concat_arrays(
            [self._chunks, misses]
        ), pa.concat_arrays([self._tokens, *encoded])
        return self._tokens.take(cache_indices[distinct.indices.to_numpy()])

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Encode non-null texts into list arrays of token IDs, start offsets and end offsets."""
        data, text_offsets = to_byte_buffer(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        chunks = from_byte_buffer(data, split_points).view(pa.large_string())
        first_chunk_indices = np.searchsorted(split_points, text_offsets)

        tokens = self._tokens_of(chunks)
        token_counts = pc.list_value_length(tokens).to_numpy()
        char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        chunk_starts = char_offsets[:-1] - np.repeat(
            char_offsets[first_chunk_indices[:-1]], np.diff(first_chunk_indices)
        )
        shift = np.repeat(chunk_starts.astype(np.int32), token_counts)
        ids, starts, ends = (field.to_numpy() for field in tokens.flatten().flatten())
        list_offsets = lengths_to_offsets(token_counts)[first_chunk_indices]
        return [
            pa.ListArray.from_arrays(list_offsets, values)
            for values in (ids, starts + shift, ends + shift)
        ]


class Decoder:
    """Decodes token ID lists to bytes. Unknown or null IDs decode to U+FFFD, and null lists to empty bytes."""

    def __init__(self, tokenizer: Tokenizer):
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        vocab = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in tokenizer.get_vocab().items()
        }
        self._unknown = max(vocab) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [vocab.get(token_id, replacement) for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        data, offsets = to_byte_buffer(
            self._bytes.take(
                np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            )
        )
        return from_byte_buffer(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.list_value_length(id_lists), TOKENS_PER_BATCH)
        return pa.concat_arrays([self._decode(id_lists[rows]) for rows in slices]).cast(
            pa.binary()
        )


def encode_texts(
    documents: DataFrame,
    tokenizer: Tokenizer,
    **derived_columns: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Tokenize each text without a shuffle, adding ``token_ids``, ``token_starts`` and ``token_ends``.

    Expects a tokenizer from ``load_tokenizer``. Offsets are in code points; if a character is split across tokens,
    each of them spans the whole character. ``derived_columns`` maps extra column names to functions of the token
    IDs, such as a ``Decoder``, which run in the same pass.

    Null or empty text produces no tokens, and special token strings are treated as ordinary text. Results depend
    only on the text, so duplicate rows get identical results. Output columns overwrite any with the same name.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    empty_ids = pa.array([], pa.list_(pa.int32()))
    output_types = dict.fromkeys(_TOKEN_COLUMNS, empty_ids.type) | {
        name: derive(empty_ids).type for name, derive in derived_columns.items()
    }
    passthrough_df = documents.drop(*output_types)
    temp_names = [temp_column_name() for _ in passthrough_df.columns]
    text_column = temp_names[
        [name.lower() for name in passthrough_df.columns].index("text")
    ]
    renamed_df = passthrough_df.toDF(*temp_names)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(broadcast_tokenizer.value)
        batch_slices = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(
                pc.binary_length(batch[text_column]), TEXT_BYTES_PER_BATCH
            )
        )
        for batch_slice in batch_slices:
            ids, starts, ends = encoder(batch_slice[text_column].fill_null(""))
            derived = [derive(ids) for derive in derived_columns.values()]
            yield pa.record_batch(
                [*batch_slice.columns, ids, starts, ends, *derived],
                [*temp_names, *output_types],
            )
        # The worker is reused for other tasks, and Arrow would otherwise retain the chunk cache's memory.
        encoder.forget()
        pa.default_memory_pool().release_unused()

    schema = StructType(
        [*renamed_df.schema, *from_arrow_schema(pa.schema(output_types))]
    )
    return renamed_df.mapInArrow(encode_batches, schema).toDF(
        *passthrough_df.columns, *output_types
    )


def decode_tokens(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_bytes`` and ``decoded_text``, overwriting those columns if present.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. An incomplete
    character at the end of a truncated sequence becomes U+FFFD.
    """
    decoder = Decoder(tokenizer)
    decoded_bytes = arrow_udf(lambda id_lists: decoder(id_lists), "binary")("token_ids")
    decoded_df = expand_struct(
        rows.drop("decoded_text"), struct(decoded_bytes.alias("decoded_bytes"))
    )
    return decoded_df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )
