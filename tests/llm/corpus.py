"""Helpers for building small test corpora. All words, languages, people and credentials are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Maps each synthetic language to its (function words, syllables).
LANGUAGES = {
    "aa": (
        "ka no wa mi to de ya ne".split(),
        "ka ki ku ma mi mo na no ra ri sa shi ta to yo".split(),
    ),
    "bb": (
        "der und ist zum ob nur wer vom".split(),
        "sch ung ber lich keit pfl ver ein tz ach öh stü gen".split(),
    ),
    "cc": (
        "и в не на он по за из".split(),
        "ро ва ни сто при ло мо ск ий да ре ть го".split(),
    ),
}
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row text_key row_key node root turn id variant tile shard tie length offset sequence_id ids words common lot "
    "verdict score entities terms spans candidates live owner repository leaks licenses n_tokens kept count"
).split()


def words(seed, count, language="aa"):
    rng, (function_words, syllables) = Random(seed), LANGUAGES[language]
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed, count, language="aa"):
    """Generate text with ten words per sentence and three sentences per line."""
    tokens = words(seed, count, language)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = Random(seed), text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(rows):
    """Build an Arrow table from (doc_id, text) rows, each optionally followed by lang and source."""
    full_rows = [
        (*row, *("aa", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def documents(spark, rows):
    """Build a documents DataFrame with extra columns that expose column name collisions in the operators."""
    docs = table(rows)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    return spark.createDataFrame(docs)


def write_corpus(corpus_dir, rows, items=()):
    Path(corpus_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows), Path(corpus_dir, "documents.parquet"))
    pq.write_table(benchmark(items), Path(corpus_dir, "benchmark.parquet"))
    return str(corpus_dir)


def benchmark(items):
    return table(items).select(["doc_id", "text"]).rename_columns(["item_id", "text"])


def read_sample_rows(corpus_dir, table_name="documents"):
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(Path(corpus_dir, f"{table_name}.parquet")).to_pylist()
    ]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "one"),
    (905, "\U0001f600 ǅ İstanbul\u00a0ß\u2003x \x00 \ufeff 中文 ▁ ▁a"),
    (906, generate_text(906, 60)),
    (906, generate_text(906, 60)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 40)),
    (None, generate_text(909, 40)),
    (None, None),
    (-5, generate_text(910, 30_000)),
]
