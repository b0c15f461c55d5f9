"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve the input schema. Each result is materialized to shared storage before the next stage reads it, so losing
an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.llm.decontamination import ContaminationDetector
from farelake.llm.jaccard_join import JaccardJoin
from farelake.llm.language_id import fit_language_model
from farelake.llm.queries import build_packing_layout, read_corpus_table
from farelake.llm.secret_scan import SecretScanner
from farelake.llm.workspace import Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. Unlabelled documents are scored like any other. If no document
    is labelled, there are no languages to compare against and every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    return (
        model.accepted(docs)
        if model.languages
        else docs.where(col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster. Rows without words are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. All other rows are kept."""
    return ContaminationDetector().decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live credentials and update ``n_chars`` where the text changed. No rows are dropped."""
    return SecretScanner().redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. A null or empty text contributes only its end token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir)
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.table(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
