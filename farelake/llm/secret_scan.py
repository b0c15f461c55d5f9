"""Finding credentials, and telling live ones from examples by who has them. Built-in functions only.

A key from a tutorial is pasted by many unrelated owners. A real one stays with its owner, however often that owner
repeats it. So candidates are counted over the whole corpus, by their hashes, in distinct owners and repositories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from farelake.llm.spans import Detector, find_spans, replace_spans, span
from farelake.llm.workspace import hash128, persist_to_table, text_or_empty
from farelake.operators.skew import skew_join_aggregate

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"

_ASSIGNMENT_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|0{8}|12345678|abcdefgh"


def _extract_credential(match: Column) -> Column:
    return regexp_replace(match, f"^{_ASSIGNMENT_PREFIX_PATTERN}", "")


GENERIC_DETECTORS = (
    Detector(
        "assign",
        f"{_ASSIGNMENT_PREFIX_PATTERN}[A-Za-z0-9+/_.=-]+",
        lambda match: F.length(_extract_credential(match)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", clue=lambda text: text.contains("AKIA")),
    Detector("hex", "[0-9a-f]{16,}"),
)
# Published formats of service tokens, JSON web tokens and PEM private keys.
FORMAT_DETECTORS = (
    Detector(
        "service",
        r"(?<![A-Za-z0-9])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_)[A-Za-z0-9_-]{16,}",
        clue=lambda text: text.contains("_") | text.contains("-"),
    ),
    Detector(
        "jwt",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}",
        clue=lambda text: text.contains(".eyJ"),
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        clue=lambda text: text.contains("-----BEGIN"),
    ),
)
DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS


@dataclass(frozen=True)
class SecretScanner:
    """Judges every candidate by its spread and its looks.

    A candidate is an ``example`` if ``example_owners`` owners have it, or if several owners have it in
    ``example_repositories`` repositories. Otherwise it is ``live``, unless it looks like a ``placeholder``.

    ``owner`` and ``repository`` name columns. Without a repository column, each distinct text stands for one. Null is
    one more owner or repository. Copies and repeated rows add to neither count, and ids play no part. A null text
    has no candidates and stays null. An empty table gives an empty result.
    """

    owner: str = "source"
    repository: str | None = None
    example_owners: int = 3
    example_repositories: int = 10

    def findings(self, docs: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, the spans of all ``candidates``, and the spans of the ``live`` credentials in them.

        The texts are read once. All later steps work on a narrow table of what was found.
        """
        scanned = persist_to_table(self._scanned(docs, struct("doc_id")))
        return self._judged(scanned, scanned.where(_has_candidates())).select(
            "row.doc_id", "candidates", "live"
        )

    def redact(
        self, docs: DataFrame, mask: str = "[SECRET]", length_column: str | None = None
    ) -> DataFrame:
        """``docs`` with each live credential in ``text`` replaced by ``mask``. Examples stay readable.

        If the table has ``length_column``, changed rows get their new number of characters there. Only the documents
        with a candidate are stored. The others are read a second time, which spares a copy of the corpus.
        """
        row = col("row")
        scanned = self._scanned(docs, struct("*"))
        masked = replace_spans(row["text"], col("live"), lambda *_: lit(mask))
        rows = self._judged(scanned, persist_to_table(scanned.where(_has_candidates())))
        rows = rows.withColumn("row", row.withField("text", masked))
        if length_column in docs.columns:
            length = when(size("live") > 0, F.length(row["text"])).otherwise(
                row[length_column]
            )
            rows = rows.withColumn("row", row.withField(length_column, length))
        return rows.select("row.*")

    def ownership(self, docs: DataFrame) -> DataFrame:
        """Per distinct candidate: ``secret_hash``, ``n_owners``, ``n_repositories`` and ``verdict``."""
        return self._verdicts(
            _explode_candidates(self._scanned(docs, struct("doc_id")))
        )

    def _scanned(self, docs: DataFrame, row: Column) -> DataFrame:
        text_key = hash128(text_or_empty())
        return docs.select(
            row.alias("row"),
            text_key.alias("text_key"),
            col(self.owner).alias("owner"),
            (col(self.repository) if self.repository else text_key).alias("repository"),
            find_spans(text_or_empty(), DETECTORS).alias("candidates"),
        )

    def _judged(self, scanned: DataFrame, suspects: DataFrame) -> DataFrame:
        """``row``, ``candidates`` and ``live``. Only the ``suspects``, the rows with a candidate, are shuffled."""
        sightings = _explode_candidates(suspects)
        live = skew_join_aggregate(
            sightings,
            self._verdicts(sightings).where(col("verdict") == LIVE),
            ["secret_hash"],
        )
        live_span = span(
            col("start"), col("end"), len(DETECTORS), lit(LIVE), col("secret_hash")
        )
        places = live.select("text_key", "start", "end", "secret_hash").distinct()
        by_text = persist_to_table(
            places.groupBy("text_key").agg(
                sort_array(collect_list(live_span)).alias("live")
            )
        )

        no_spans = array().cast(suspects.schema["candidates"].dataType)
        judged = suspects.join(by_text, "text_key", "left")
        judged = judged.select(
            "row", "candidates", coalesce("live", no_spans).alias("live")
        )
        return judged.union(
            scanned.where(~_has_candidates()).select("row", no_spans, no_spans)
        )

    def _verdicts(self, sightings: DataFrame) -> DataFrame:
        """Counting in three partial steps keeps a widely copied example, or a large owner, out of any one task."""
        secret = ["secret_hash", "looks_live"]
        per_owner = (
            sightings.select(*secret, "owner", "repository")
            .distinct()
            .groupBy(*secret, "owner")
            .count()
        )
        spread = per_owner.groupBy(*secret).agg(
            count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
        )
        owners = col("n_owners")
        repositories = col("n_repositories")
        copied = (owners >= self.example_owners) | (
            (owners > 1) & (repositories >= self.example_repositories)
        )
        verdict = (
            when(copied, EXAMPLE).when(col("looks_live"), LIVE).otherwise(PLACEHOLDER)
        )
        return spread.select(
            "secret_hash", owners, repositories, verdict.alias("verdict")
        )


def _has_candidates() -> Column:
    return size("candidates") > 0


def _explode_candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate, placed at the credential itself and carrying only its hash."""
    credential = _extract_credential(col("value"))
    return scanned.select(
        "text_key", "owner", "repository", inline("candidates")
    ).select(
        "text_key",
        "owner",
        "repository",
        (col("end") - F.length(credential)).alias("start"),
        "end",
        sha2(credential, 256).alias("secret_hash"),
        _is_plausible_secret(credential).alias("looks_live"),
    )


def _is_plausible_secret(credential: Column) -> Column:
    """Varied characters, and neither a plain number, a name in code nor a stock phrase."""
    varied = size(array_distinct(split(credential, ""))) >= 6
    return (
        varied
        & ~credential.rlike(r"^[0-9.-]++$|^[a-z]++(?:[_.][a-z]++)++$")
        & ~credential.rlike(_PLACEHOLDER_PATTERN)
    )
