"""Small edge-case corpora and helpers for reading and writing them."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import create_small_frame
from millrace.llm.tables import SCHEMAS

VOCABULARY = """
    the a of and to in is was for on with as by at from that this it river mill stone water wheel
    grain flour bridge valley morning evening village market garden window letter friend winter
    summer little good better quiet bright turns carries follows keeps opens closes passes meets
    story studio idea mortar moral stupor loose trail class people report station history simple
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE İstanbul ΣΟΦΟΣ \N{KELVIN SIGN} straße",
    "école İstanbul ΣΟΦΟΣ k straße",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here \x1c\x85 nul\0inside",
    "😀 emoji 𝒳 and 中文 without spaces。 J\N{COMBINING CARON} E\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y it's IT'S !'s 3.14, a!. (b)",
]
# Internal and output column names of the operators, to check that inputs can also use them.
CONFLICTING_COLUMN_NAMES = """
    document text_hash dropped n_lines kept repeats fingerprint size copies copy score label verdict
    position line count key band bin open ids spans tokens payload original _group_salt
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random common words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        rng.choice(VOCABULARY) + separator for separator in separators
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_corpus_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def make_edge_case_documents() -> list[tuple]:
    """Build documents table rows with unusual, long, duplicate and near-duplicate texts."""
    boilerplate = "This Notice Appears In Many Documents"
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        generate_text(1, 30_000),
        generate_text(1, 30_000).upper(),
        "again " * 50,
    ]
    texts += [
        f"{generate_text(seed, 20 + 9 * seed)}\n {boilerplate}\r\n{boilerplate.lower()}"
        for seed in range(40)
    ]
    texts += [generate_text(99, 400)] * 3 + [generate_text(99, 400) + " more"]
    sources = ["web", "web", "Books", "é", "", None]
    return [
        (7 * i - 20, text, None, sources[i % len(sources)], text and len(text) or None)
        for i, text in enumerate(texts)
    ]


def write_corpus_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every corpus table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
