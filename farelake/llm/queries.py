"""Queries that run each corpus operator with production settings, given a SparkSession and a folder of tables.

Where DuckDB can express the full result, the reference SQL follows the query. The SQL compares raw text without
hashes, sketches or anchors, and assumes that ``doc_id`` is unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from farelake.functions.arrays import total
from farelake.llm import pii, secret_scan
from farelake.llm.decontamination import ContaminationDetector
from farelake.llm.jaccard_join import JaccardJoin
from farelake.llm.language_id import fit_language_model
from farelake.llm.license_scan import scan_licenses
from farelake.llm.packing import tokenize_and_chunk, pack_chunks
from farelake.llm.quality import QualityRules
from farelake.llm.shingles import UNSPACED_SCRIPT_PATTERN
from farelake.llm.spans import Detector, format_spans
from farelake.llm.suffix_dedup import SuffixDeduplicator
from farelake.llm.token_counts import count_tokens
from farelake.llm.tokenizing import get_vocabulary_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096

# Expects a "texts" relation with an "owner" key and a "words" list. Texts under five words yield one short shingle.
_SHINGLES_CTE = """
shingles AS (
    SELECT DISTINCT owner, string_agg(word, ' ') OVER five AS shingle, count(*) OVER five AS width
    FROM (SELECT owner, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY owner ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY width = 5 OR place = 1
),
sizes AS (SELECT owner, count(*) AS size FROM shingles GROUP BY ALL)"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return JaccardJoin().groups(read_corpus_table(spark, folder))


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS owner, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
{_SHINGLES_CTE},
meetings AS (
    SELECT a.owner AS one, b.owner AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON a.owner = one JOIN sizes b ON b.owner = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes ON owner = doc_id GROUP BY ALL
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. About 25% of rows are ``held_out`` from training; null ids never are."""
    docs = read_corpus_table(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_model(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference, and whether it passes the filter."""
    return QualityRules().assess(read_corpus_table(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, folder), get_vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(read_corpus_table(spark, folder))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token ids with their checksum."""
    chunks = tokenize_and_chunk(docs, get_vocabulary_path(PACKING_VOCABULARY))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching ``license`` and ``dice`` score, if any, and all matched license names."""
    best_match = get("licenses", 0)
    return scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        array_join(col("licenses.license"), ",").alias("all_licenses"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of its entities and the terms that disclose them."""
    sanitised = pii.PiiSanitizer().sanitise(read_corpus_table(spark, folder))
    return sanitised.select(
        "doc_id", *_span_report_columns(col("entities"), col("spans"), pii.DETECTORS)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items and maximum containment."""
    matches = ContaminationDetector().leaks(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("item_ids"),
    )


BENCHMARK_LEAKS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS owner, * EXCLUDE (text),
           regexp_extract_all(regexp_replace(lower(text), '{UNSPACED_SCRIPT_PATTERN}', ' \0 ', 'g'), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
),
{_SHINGLES_CTE},
evidence AS (
    SELECT * EXCLUDE (words) FROM shingles JOIN sizes USING (owner) JOIN texts USING (owner) WHERE width = 5
),
phrases AS (
    SELECT * EXCLUDE (words), len(words) AS width, ' ' || array_to_string(words, ' ') || ' ' AS phrase FROM texts
),
leaks AS (
    SELECT doc.doc_id, item.item_id, count(*) / item.size AS containment
    FROM evidence doc JOIN evidence item USING (shingle) WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.doc_id, item.owner, item.item_id, item.size HAVING 100 * count(*) >= 75 * item.size
    UNION ALL
    SELECT DISTINCT doc.doc_id, item.item_id, 1
    FROM phrases doc JOIN phrases item ON contains(doc.phrase, item.phrase)
    WHERE item.is_item AND NOT doc.is_item AND item.width BETWEEN 1 AND 4
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a checksum of the remainder."""
    return (
        SuffixDeduplicator()
        .remove_repeats(read_corpus_table(spark, folder))
        .select(
            "doc_id",
            "n_bytes",
            total(transform("removed", lambda span: span["end"] - span["start"])).alias(
                "n_removed"
            ),
            size("removed").cast("bigint").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


# The text is hex-encoded, so a 100-byte window is 200 characters long.
REPEATED_PASSAGES_SQL = """
WITH blocks AS (
    SELECT doc_id, unnest(parts) AS block, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{1,200}') AS parts FROM documents)
),
stretches AS (SELECT *, concat(block, lead(block) OVER (PARTITION BY doc_id ORDER BY number)) AS stretch FROM blocks),
windows AS (
    SELECT doc_id, 100 * number + step AS place, substring(stretch, 2 * step + 1, 200) AS ahead
    FROM (SELECT *, unnest(range(len(block) // 2)) AS step FROM stretches)
),
starts AS (
    SELECT doc_id, place, left(ahead, 2) AS byte,
           len(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
bytes AS (
    SELECT *, bool_or(repeats) OVER (along ROWS 99 PRECEDING) AS removed,
           bool_or(repeats) OVER (along ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's generic secret candidates by kind, and return their spans and those of live credentials."""
    findings = secret_scan.SecretScanner().findings(read_corpus_table(spark, folder))
    generic_spans = F.filter(
        "candidates",
        lambda candidate: candidate["rank"] < len(secret_scan.GENERIC_DETECTORS),
    )
    all_spans = sort_array(concat(generic_spans, "live"))
    return findings.select(
        "doc_id",
        *_span_report_columns(generic_spans, all_spans, secret_scan.GENERIC_DETECTORS),
    )


def _span_report_columns(
    base_spans: Column, all_spans: Column, detectors: Sequence[Detector]
) -> list[Column]:
    count_cols = [
        (size(base_spans) - size(array_remove(base_spans["kind"], detector.kind)))
        .cast("bigint")
        .alias(f"n_{detector.kind}")
        for detector in detectors
    ]
    return [
        *count_cols,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
