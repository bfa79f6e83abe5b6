"""Corpus table schemas, loaders and shared DataFrame helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.joins import lookup_join
from tillsight.operators.sizing import repartition_if_small
from tillsight.session import using_settings
from tillsight.sources.tables import load_table
from tillsight.sources.workspace import stage

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS = "vec_id long, embedding array<float>"
LABELS = "doc_id long, quality int, toxic int"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "documents", DOCUMENTS), "doc_id"
    )


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "embeddings", EMBEDDINGS)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels", LABELS)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame in the shared directory and let Spark clean up its upstream shuffle files.

    A multi-step job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    with using_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add the named fields of a struct as top-level columns."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, row_id: str, how: str = "left"
) -> DataFrame:
    """Join ``key`` to the first column of ``lookup_df`` and add its other columns, salting hot keys by ``row_id``.

    Input columns get positional aliases during the join to avoid name collisions while still allowing column pruning.
    """
    key_name, *lookup_cols = lookup_df.columns
    alias_to_name = {f"_{index}": name for index, name in enumerate(df.columns)}
    keyed_df = df.select("*", key, row_id).toDF(*alias_to_name, key_name, "_row_id")
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in lookup_cols
    )
    return lookup_join(keyed_df, lookup_df, key_name, how, "_row_id").select(
        *input_cols, *lookup_cols
    )
