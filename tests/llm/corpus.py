"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from quotekeep.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = (
    "an ble der en ge hau in ka lo mi nor os pa que ri sta tion un ver wa".split()
)
# Nulls, blank strings, duplicate rows, a duplicate ID, and non-ASCII text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, None),
    (None, "a text without an id"),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id"),
    (904, "with two texts"),
    (905, "Größe 😀 삼성 İstanbul\0end"),
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, word_count: int) -> str:
    """Generate ``word_count`` random words, grouped into twelve-word sentences."""
    tokens = words(seed, word_count)
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, word_count, 12)
    )


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return create_local_df(spark, list(rows), schema)


def add_conflicting_columns(df, *names: str):
    """Add a literal column for each name, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
