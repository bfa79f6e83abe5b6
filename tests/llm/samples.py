"""Small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tillsight.llm.corpus import DOCUMENTS
from tillsight.session import create_small_dataframe

# Output and intermediate column names used by the operators, for testing name collisions.
CLASHING_NAMES = """
    all at bucket bytes class copies doc.id edits findings fingerprint group host ids kept key length licenses line
    n_copies n_tokens n_words node offset original pack page piece position rate row rows score shard size spans start
    text_hash tie toxic tree vector word _salt
""".split()


def random_text(seed: int, num_words: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **columns: Sequence,
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    langs, sources = (
        columns.get(name, [default] * len(texts))
        for name, default in (("lang", "en"), ("source", "web"))
    )
    char_counts = [None if text is None else len(text) for text in texts]
    return create_small_dataframe(
        spark,
        list(zip(ids, texts, langs, sources, char_counts, strict=True)),
        DOCUMENTS,
    )


# Null and duplicate ids, duplicate rows, and null, empty, whitespace-only, special-character and very long texts.
EDGE_CASE_ROWS = [
    (None, random_text(1, 30)),
    (None, None),
    (-5, ""),
    (1, None),
    (2, " \t\r\n\x0b\x0c"),
    (3, random_text(2, 40)),
    (3, random_text(2, 40)),
    (3, random_text(3, 25)),
    (4, "\x00 \U0001f6d2 e\u0301 İSTANBUL\u00a0ΟΔΟΣ <|endoftext|> 你好"),
    (5, random_text(4, 60_000)),
    (2**62, "x" * 20_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*EDGE_CASE_ROWS, strict=True)
    values_with_nulls = [None if index % 4 == 0 else "en" for index in range(len(ids))]
    return with_clashing_columns(
        make_documents(
            spark, texts, ids, lang=values_with_nulls, source=values_with_nulls
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and make the tasks for odd-numbered partitions fail partway through their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 2
            ):
                raise RuntimeError("lost on purpose")
            yield batch.slice(len(batch) // 2)

    return df.repartition(3, df.columns[0]).mapInArrow(fail_first_attempt, df.schema)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected: pa.Table = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
