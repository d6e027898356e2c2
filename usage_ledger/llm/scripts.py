"""Unicode script detection by code point range, and script-aware word tokenization."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from usage_ledger.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    from_byte_buffer,
)

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
SCRIPT_COUNT = OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    categories = np.array(
        [unicodedata.category(chr(code_point)) for code_point in range(len(table))],
        "U1",
    )
    table[categories != "L"] = NO_LETTER
    table[categories == "M"] = MARK
    return table


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. A word is a run of letters in one script, including combining marks.

    ``text``, ``start``, ``end`` and ``spelling`` have one value per occurrence. The distinct lowercase spellings are
    concatenated in ``letters``; ``offsets`` holds their start positions and ``script`` their script IDs.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray
    script: np.ndarray


def split_words(texts: pa.Array, script_table: np.ndarray) -> Words:
    """Split non-null texts into words. Positions are code point offsets within each text."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
    )
    scripts = script_table.take(code_points)
    boundaries = np.flatnonzero(
        (scripts[1:] != scripts[:-1]) & (np.minimum(scripts[1:], scripts[:-1]) != MARK)
    )
    starts = boundaries[scripts[boundaries + 1] != NO_LETTER]
    ends = boundaries[scripts[boundaries] != NO_LETTER]

    spellings = from_byte_buffer(
        code_points[scripts != NO_LETTER], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    data, offsets = to_byte_buffer(spellings.dictionary)
    letters = data.view(np.uint32)
    offsets = offsets // code_points.itemsize
    spelling_scripts = np.maximum.reduceat(script_table.take(letters), offsets[:-1])

    spelling_ids = spellings.indices.to_numpy()
    has_letter = spelling_scripts[spelling_ids] != MARK
    starts = starts[has_letter]
    ends = ends[has_letter]
    spelling_ids = spelling_ids[has_letter]
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowered])
    text_ids = np.searchsorted(text_starts, starts, "right") - 1
    return Words(
        text_ids,
        starts - text_starts[text_ids],
        ends - text_starts[text_ids],
        spelling_ids,
        letters,
        offsets,
        spelling_scripts,
    )
