"""Small test corpora. All languages, toxic words and texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import create_arrow_table, create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
SYLLABLES = {
    "aa": "ka lo mi nu pe ta ri so ve".split(),
    "bb": "schw arz berg ung keit ör pf ach ie".split(),
    "cc": "да ро ми ку не пра ст во ли".split(),
}
TOXIC_WORDS = "grubnose mudwit slopjaw dregling".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id key size score source_size target copies taken epoch draw turn row_no slice_no weight "
    "shard slot lang_pred p_toxic root component_id kept digest count token_ids maybe_listed bits"
).split()


def generate_text(seed: int, length: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(length)
    )
    return " ".join(map("".join, syllables))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def texts(spark, rows) -> DataFrame:
    return create_dataframe(spark, list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that clash with internal names, one that needs quoting and an unorderable map."""
    extra_columns = {
        name: lit("mine")
        for name in (*INTERNAL_COLUMN_NAMES, "a.b c")
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def write_test_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def reference_connected_components(node_ids, edges) -> dict:
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|MapInArrow", plan) is not None
