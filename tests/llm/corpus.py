"""Helpers for building small test corpora. All texts, labels and conversations are synthetic."""

import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
TURN_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ou wh".split(),
    "fi": "ka ki ku ta tä la lä ma mi ssa ssä nen va yö uu aa kko tti jä pu".split(),
    "ru": "ст но то на ен ов ни ра во ко пр ли ос ер ка ло ре ть".split(),
    "el": "το κα να ου αι ης με τα πο ει ρο λη".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "\n\n\n\n", "x", "\x00", "1 2 3"]
EDGE_CASE_TEXTS += ["İstanbul ǅ ß ſ K", "😀 a\u0301 \u0301 漢字", "a\x85b\xa0c\x1cd"]


def generate_sentence(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def generate_prose(rng: random.Random, n_lines: int, lang: str = "en") -> str:
    return "\n".join(
        generate_sentence(rng, rng.randint(8, 30), lang) for _ in range(n_lines)
    )


def make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


class ParquetTableFactory:
    """Writes rows to Parquet files and reads them back as a DataFrame, with one Spark task per file."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def __call__(self, schema, rows, name=None, files=3):
        rows = list(rows)
        path = self.folder / f"{name or uuid.uuid4().hex}.parquet"
        path.mkdir(parents=True)
        for file_index in range(files):
            pq.write_table(
                make_arrow_table(schema, rows[file_index::files]),
                path / f"{file_index}.parquet",
            )
        return self.spark.read.parquet(str(path))

    def documents(self, texts, **options):
        """Create a documents DataFrame with sequential IDs starting at 0."""
        return self(DOCUMENT_SCHEMA, enumerate(texts), **options)


def collect_ordered_by_id(df, *columns):
    """Collect the given columns ordered by ``doc_id``, as plain values for one column or tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
