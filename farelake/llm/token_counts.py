"""Count the tokens in each document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from farelake.llm.ragged import rebatch_by_text_bytes
from farelake.llm.tokenizing import distribute_encoder
from farelake.llm.workspace import text_or_empty


def count_tokens(
    docs: DataFrame, vocabulary_path: str, batch_bytes: int = 8 << 20
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, using a ``.model`` or ``.json`` vocabulary file.

    Texts are encoded in batches of about ``batch_bytes``, and longer texts are split across batches at safe
    boundaries. Tasks return only counts, and no shuffle is needed.

    Null texts are treated as empty and have no tokens. Invalid UTF-8 bytes are encoded as U+FFFD. Rows are processed
    independently, so null and duplicate ids pass through. Empty input produces an empty result.
    """
    load_encoder = distribute_encoder(docs.sparkSession, vocabulary_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_bytes(batches, batch_bytes):
            encoder = encoder or load_encoder()
            counts = encoder.count(batch["text"], 2 * batch_bytes)
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts_df = docs.select(
        col("doc_id").cast("bigint"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts_df.mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
