"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import frame
from tickloom.llm.tables import SCHEMAS
from tickloom.sources.catalog import table_path

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no\u00a0break\u2003wide\x85next \x1c\x00 e\u0301 ΟΔΟΣ İstanbul 漢字 🙂🙂",
    "it's  they'll\n\n  x^1 ^ 2024 --> <|endoftext|> ",
    "x" * 5_000,
    "again " * 3_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences, one per line. Different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = [" ".join(words[start : start + 12]) for start in range(0, n_words, 12)]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents_from_rows(list(enumerate(texts)))


def documents_from_rows(rows: Sequence[tuple[int | None, str | None]]) -> DataFrame:
    return frame("doc_id long, text string", rows).coalesce(2)


def make_labels(values: Iterable[int | None]) -> DataFrame:
    return frame("doc_id long, label int", list(enumerate(values)))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering the edge-case texts, a very long text, a duplicate row and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(9001, 30_000), prose(9002, 80)]))
    return [
        *rows,
        rows[-1],
        (None, prose(9003, 70)),
        (None, prose(9004, 60)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns that collide with an operator's own, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def run_corpus_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the corpus tables in ``data_dir`` and return the rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection.sql(sql).fetchall()
