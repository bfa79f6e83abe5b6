"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema and drop any extra columns. Null and empty texts pass
the filters, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import jaccard, mixing, pii, queries
from tillsight.llm.corpus import load_documents, materialize

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs.select(*_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs.select(*_COLUMNS), shingle_words=5, threshold=0.8
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with placeholders and recompute ``n_chars``."""
    return pii.mask_personal_data(docs.select(*_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to the largest corpus that matches the target mix without upsampling."""
    return mixing.sample_mixture(
        docs.select(*_COLUMNS),
        queries.train_language_classifier(docs),
        queries.LANGUAGE_WEIGHTS,
        max_rate=1.0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = load_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
