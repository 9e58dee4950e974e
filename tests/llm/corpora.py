"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Nulls, empty and blank texts, duplicate rows and ids, and characters of every UTF-8 byte length.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (None, "a row without an id"),
    (None, None),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-9006, "Ünï cödé \u00a0 漢字 😀😀 e\u0301 \x00 İ ΣΑΣ"),
]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "row row_key key_0 read_in _key _piece start end window width words scan data firsts anchor "
    "ranges position rank place content term terms idf whole digest sketch set_id group kept count "
    "leader held verdict secrets redacted shard slot fingerprint n_tokens ids decoded score "
    "accepted lang_pred n_bytes n_hit n_shingles component_id section part rendered formatted a.b"
).split()


def documents(
    spark: SparkSession, docs: Iterable[Doc], add_conflicts: bool = True
) -> DataFrame:
    """Build a three-partition ``doc_id, text`` DataFrame, adding conflicting columns by default."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    df = spark.createDataFrame(table).repartition(3)
    return with_conflicting_columns(df) if add_conflicts else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts from different seeds share no word trigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 11)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
