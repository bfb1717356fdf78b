"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces   before,\tbetween\n\n and after  ",
    "it's they'LL we'd 12345 3.14 a,b.c... wait,'s",
    "no\xa0 break\u2003 em\u3000 wide\x85 next\x1c sep \u2581 low\u2581 bar",
    "e\u0301 \u0301e J\u030c İSTANBUL ΟΔΟΣ Straße ﬁn",
    "日本語のテキスト、😀👩‍👩‍👧 \U00020000",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|><|startoftext|> <s> </s> <unk>",
    "nul\x00 \x00\x00 end\x00",
    "a" * 3001,
    "ab ab ab ab ab\nab ab ab ab ab\n\n \n \nab ab ab ab ab\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences of synthetic words, with `length` words in total."""
    rng = random.Random(seed)
    syllables = "an be cho da el fi gor hu in ka lo mi ne or pa qui ro su té ur".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, length, 11)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(seed: int) -> str:
    """Generate low-quality text that is symbol-heavy, uppercase or repetitive, depending on the seed."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 60),
    ][seed % 3]


def make_edge_case_documents() -> list[tuple]:
    """Return rows with unusual and very long texts, null ids and sources, duplicates, and one id with two texts."""
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (-7, prose(1), "a")
    return [
        *rows,
        duplicate,
        duplicate,
        (-7, prose(2), "b"),
        (None, prose(3), "a"),
        (2**62, prose(4, 70_000), "b"),
    ]


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(2)


def write_table(
    data_dir: Path, name: str, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


# Temporary column names used by the operators, plus one name that needs quoting.
TEMP_COLUMN_NAMES = "key node region count words weight _result _digest _host _layout _place _quota _choice a.b".split()


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with temporary columns and `output_columns`, all set to the sentinel `mine`."""
    return df.withColumns(
        {name: lit("mine") for name in (*TEMP_COLUMN_NAMES, *output_columns)}
    )


def are_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in TEMP_COLUMN_NAMES)
