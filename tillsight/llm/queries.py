"""Predefined corpus jobs. Each applies one operator to an entire stored table using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    embedding_dedup,
    jaccard,
    licenses,
    line_frequency,
    mixing,
    packing,
    pii,
    token_counts,
    token_files,
    toxicity,
)
from tillsight.llm.corpus import (
    load_documents,
    load_embeddings,
    load_labels,
    materialize,
)
from tillsight.sources.workspace import resolve_output_folder

# End-of-document token ids for token stores and packed sequences.
STORE_END_ID = 2
SEQUENCE_END_ID = 1

# Target share of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document grants, with the location and wording differences of each finding."""
    return licenses.scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at a cosine similarity threshold of 0.95 and flag the one to keep per group."""
    grouped = embedding_dedup.near_duplicate_vectors(
        load_embeddings(spark, data_dir), threshold=0.95
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document. The per-kind counts and the digest exclude obfuscated matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return pii.find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_plain_spans, pii.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def train_language_classifier(docs: DataFrame) -> mixing.DomainClassifier:
    """Train a classifier on the documents that have a language label."""
    return mixing.fit_domain_classifier(docs, "lang")


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that give each language its target token share."""
    docs = load_documents(spark, data_dir)
    plan = mixing.plan_mixture(docs, train_language_classifier(docs), LANGUAGE_WEIGHTS)
    return plan.select("doc_id", "source", "n_tokens", "posteriors", "rate", "n_copies")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 over four-word shingles."""
    return jaccard.near_duplicate_groups(
        load_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = load_labels(spark, data_dir).filter(~_is_held_out())
    return toxicity.fit_toxicity_model(load_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        load_documents(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_store_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, length and checksum."""
    store_dir = resolve_output_folder(spark, data_dir, output_dir, "token-store")
    token_files.write_token_store(
        load_documents(spark, data_dir), store_dir, STORE_END_ID
    )
    stored_docs = token_files.read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a sequence and offset, replacing its token ids with a checksum."""
    chunks = packing.chunk_documents(docs, SEQUENCE_END_ID)
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return each chunk's sequence and offset."""
    return build_packing_plan(load_documents(spark, data_dir))


def token_counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking, re-tokenizing only around the masked spans."""
    counted = token_counts.count_tokens(
        pii.with_masking_edits(load_documents(spark, data_dir))
    )
    # Materialize the edit inputs so that the two steps do not run their Python workers concurrently.
    edit_input_cols = (
        F.when(F.size("edits") > 0, F.col(name)).alias(name)
        for name in ("text", "tree")
    )
    staged = materialize(
        counted.select("doc_id", "n_tokens", "edits", *edit_input_cols)
    )
    edited = token_counts.apply_edits(
        staged.withColumn("n_tokens_before", F.col("n_tokens"))
    )
    return edited.select(
        "doc_id", "n_tokens_before", "n_tokens", "n_edits", "reencoded_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, boilerplate line count, and whether enough text remains to keep it."""
    quality = line_frequency.evaluate_quality(load_documents(spark, data_dir))
    return quality.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


JOBS = (
    document_licenses,
    embedding_duplicates,
    personal_data_spans,
    language_mixture,
    jaccard_components,
    toxicity_scores,
    token_store_contents,
    packed_pieces,
    token_counts_after_masking,
    quality_verdicts,
)
