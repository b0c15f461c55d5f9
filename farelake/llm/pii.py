"""Detect and redact PII using only built-in Spark functions.

Regexes detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking these
is not enough if a nearby term, such as a surname, allows re-identification. Following Sánchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), the *disclosure* of entity c by term t
is the fraction of c's information content that t reveals:

    PMI(c; t) / IC(c) = log(P(c | t) / P(c)) / log(1 / P(c))

Probabilities are relative document frequencies. A disclosure of 1 means that the term never occurs without the entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    base64,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    forall,
    format_string,
    get,
    inline,
    inline_outer,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from farelake.functions.arrays import bind_once, total
from farelake.llm.spans import Detector, find_spans, replace_spans, span
from farelake.llm.workspace import (
    Workspace,
    broadcast_if_small,
    hash128,
    persist_to_table,
    text_or_empty,
)
from farelake.operators.skew import skew_join_aggregate, repartition_for_fanout

REMOVED, GENERALISED = "removed", "generalised"

_MAX_BROADCAST_TERMS = 2_000_000
_MAX_BROADCAST_KEYS = 1_000_000


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    checksum = total(transform(split(reverse(_extract_digits(match)), ""), luhn_term))
    return when(
        F.length(_extract_digits(match)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_valid_ipv4(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ipv4),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        clue=lambda text: text.contains("+"),
    ),
)
_TERM_DETECTOR = Detector("term", r"\p{L}[\p{L}\p{M}]*+")


@dataclass(frozen=True)
class PiiSanitizer:
    """Redacts protected entities and the terms that disclose them.

    A term co-occurs with an entity if both appear anywhere in the same document. Terms with a disclosure of at least
    ``remove_from`` are removed. Other terms that reach ``generalise_from`` are replaced with a placeholder for the
    entity kind they disclose.

    An association needs ``min_texts`` distinct texts to count as ``proven``, because any rare word appears to disclose
    whatever it co-occurs with once. Proven terms are redacted in every document. However, most people are named only
    once, so a single text is enough for a capitalised term within ``context_words`` of the entity. Such terms are at
    most generalised, and only in documents that contain an entity.
    """

    context_words: int = 8
    min_texts: int = 2
    generalise_from: float = 0.9
    remove_from: float = 0.99

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, entity spans (``entities``), all redacted ``spans`` and sanitised ``text`` for each row.

        Term spans have the kind ``removed`` or ``generalised``. Documents with no entity and no proven term pass
        through unchanged, and avoid a shuffle as long as the keys of documents with a proven term can be broadcast.
        Null text has no spans and stays null. Each row counts as a document regardless of its id, but duplicate texts
        count once towards ``min_texts``. Empty input gives an empty result.
        """
        scanned = docs.select(
            "doc_id", "text", find_spans(text_or_empty(), DETECTORS).alias("entities")
        )
        pii_docs = persist_to_table(
            scanned.where(size("entities") > 0).withColumn(
                "text_key", hash128(col("text"))
            )
        )
        empty_spans = array().cast(pii_docs.schema["entities"].dataType)
        keyed_docs = docs.select(
            "doc_id",
            "text",
            empty_spans.alias("entities"),
            hash128(col("text")).alias("text_key"),
        )
        n_docs = docs.count()
        with Workspace(docs.sparkSession) as workspace:
            texts = workspace.table(_distinct_texts_with_terms(pii_docs))
            entities = workspace.table(_group_entities(texts))
            candidate_terms = workspace.table(
                self._suspects(
                    workspace.table(_count_docs_per_term(texts)), docs, n_docs
                )
            )
            disclosures = workspace.table(
                self._disclosures(
                    self._co_occurrences(texts, entities, candidate_terms), n_docs
                )
            )
            proven_terms = workspace.table(
                _max_disclosure_per_term(disclosures.where("proven"))
            )
            term_only_keys = broadcast_if_small(
                persist_to_table(
                    _find_other_texts_with_terms(proven_terms, docs, texts)
                ),
                _MAX_BROADCAST_KEYS,
            )
            term_only_docs = persist_to_table(
                keyed_docs.join(term_only_keys, "text_key", "left_semi")
            )
            term_spans = persist_to_table(
                self._term_spans(texts, _max_disclosure_per_term(disclosures)).union(
                    self._term_spans(
                        workspace.table(_distinct_texts_with_terms(term_only_docs)),
                        proven_terms,
                    )
                )
            )

        spans = sort_array(concat("entities", coalesce("terms", array())))
        redacted_docs = (
            pii_docs.unionByName(term_only_docs)
            .join(term_spans, "text_key", "left")
            .select("doc_id", "entities", spans.alias("spans"), "text")
            .withColumn(
                "text", replace_spans(col("text"), col("spans"), _redaction_placeholder)
            )
        )
        clean_docs = (
            scanned.where(size("entities") == 0)
            .join(term_only_keys, hash128(col("text")) == col("text_key"), "left_anti")
            .select("doc_id", empty_spans, empty_spans, "text")
        )
        return redacted_docs.union(clean_docs)

    def _suspects(
        self, pii_doc_counts: DataFrame, docs: DataFrame, n_docs: int
    ) -> DataFrame:
        """Return each candidate ``term`` that could disclose an entity, with its document frequency (``with_term``).

        A term's disclosure is highest when all its PII documents (``exposed``) share an entity that appears nowhere
        else. For common words even this upper bound is below the threshold, so they are pruned before the entity join.
        """
        # If the hashes are broadcast, Spark pushes the semi join below the aggregation. Otherwise each task
        # pre-aggregates first.
        term_hashes = broadcast_if_small(
            pii_doc_counts.select(xxhash64("term").alias("wanted")),
            _MAX_BROADCAST_TERMS,
        )
        doc_freqs = (
            docs.select(explode_outer(_extract_distinct_words()).alias("term"))
            .groupBy("term")
            .agg(count("*").alias("with_term"))
            .join(term_hashes, xxhash64("term") == col("wanted"), "left_semi")
        )
        upper_bound = coalesce(
            _disclosure_score(col("exposed"), col("exposed"), n_docs), lit(1.0)
        )
        return (
            doc_freqs.join(pii_doc_counts, "term")
            .where(upper_bound >= self.generalise_from)
            .select("term", "with_term")
        )

    def _co_occurrences(
        self, texts: DataFrame, entities: DataFrame, candidate_terms: DataFrame
    ) -> DataFrame:
        """Count documents (``with_both``) per entity group and term, keeping pairs that are ``proven`` or ``named``."""
        groups = skew_join_aggregate(
            _explode_entities(texts).select("text_key", "entity"), entities, ["entity"]
        )
        groups = groups.select("text_key", "group", "kind", "with_entity").distinct()
        names = texts.select(
            inline_outer(self._names_nearby(col("entities"), col("terms")))
        ).distinct()
        names = (
            skew_join_aggregate(names, entities, ["entity"])
            .select("group", "term", lit(True).alias("named"))
            .distinct()
        )
        return (
            skew_join_aggregate(
                _explode_terms(texts).join(candidate_terms, "term"),
                groups,
                ["text_key"],
            )
            .groupBy("group", "kind", "with_entity", "term", "with_term")
            .agg(
                F.sum("copies").alias("with_both"),
                (count_if("outside") >= self.min_texts).alias("proven"),
            )
            .join(names, ["group", "term"], "left")
            .where(col("proven") | col("named"))
        )

    def _disclosures(self, co_occurrences: DataFrame, n_docs: int) -> DataFrame:
        """Return each ``disclosure`` high enough to redact its ``term``, with the entity kind it ``reveals``."""
        disclosure = _disclosure_score(col("with_both"), col("with_entity"), n_docs)
        should_remove = (col("proven") & (disclosure >= self.remove_from)).alias(
            "remove"
        )
        return co_occurrences.where(disclosure >= self.generalise_from).select(
            "term",
            "proven",
            "named",
            should_remove,
            disclosure.alias("disclosure"),
            col("kind").alias("reveals"),
        )

    def _names_nearby(self, entities: Column, terms: Column) -> Column:
        """Pair each entity with the capitalised terms in its context window, which bounds the fan-out per mention."""

        def context_pairs(tokens: Column, token: Column, index: Column) -> Column:
            context = transform(
                sequence(index - self.context_words, index + self.context_words),
                lambda i: get(tokens, i),
            )
            pairs = transform(
                F.filter(
                    context,
                    lambda other: (other["kind"] == _TERM_DETECTOR.kind)
                    & other["value"].rlike(r"^[\p{Lu}\p{Lt}]"),
                ),
                lambda term: struct(
                    token["value"].alias("entity"), lower(term["value"]).alias("term")
                ),
            )
            return when(token["kind"] != _TERM_DETECTOR.kind, pairs).otherwise(array())

        keyed_entities = transform(
            entities,
            lambda entity: entity.withField("value", _canonical_entity_key(entity)),
        )
        return bind_once(
            sort_array(concat(keyed_entities, terms)),
            lambda tokens: flatten(
                transform(
                    tokens, lambda token, index: context_pairs(tokens, token, index)
                )
            ),
        )

    def _term_spans(self, texts: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
        """Collect the spans of disclosing terms per text. Each span's value is the entity kind the term reveals."""
        occurrences = texts.select("text_key", inline("terms")).withColumn(
            "term", lower("value")
        )
        action = when(col("remove"), REMOVED).otherwise(GENERALISED)
        term_span = span(
            col("start"), col("end"), len(DETECTORS), action, col("reveals")
        )
        return (
            occurrences.join(disclosing_terms, "term")
            .groupBy("text_key")
            .agg(collect_list(term_span).alias("terms"))
        )


def _distinct_texts_with_terms(docs: DataFrame) -> DataFrame:
    """Deduplicate texts, returning the count of ``copies``, ``entities``, non-entity ``terms`` and all ``words``."""
    texts = docs.groupBy("text_key", "text", "entities").agg(count("*").alias("copies"))
    masked_text = replace_spans(
        col("text"), col("entities"), lambda _, length: repeat(lit(" "), length)
    )
    terms = bind_once(masked_text, lambda text: find_spans(text, [_TERM_DETECTOR]))
    return repartition_for_fanout(texts, ["text_key"]).select(
        "text_key",
        "copies",
        "entities",
        terms.alias("terms"),
        _extract_distinct_words().alias("words"),
    )


def _extract_distinct_words() -> Column:
    return array_distinct(
        regexp_extract_all(lower("text"), lit(_TERM_DETECTOR.pattern), 0)
    )


def _explode_entities(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct ``entity``."""
    mentions = texts.select("text_key", "copies", explode("entities").alias("span"))
    return mentions.select(
        "text_key",
        "copies",
        "span.kind",
        _canonical_entity_key(col("span")).alias("entity"),
    ).distinct()


def _group_entities(texts: DataFrame) -> DataFrame:
    """Return the ``kind``, document frequency (``with_entity``) and ``group`` key of each ``entity``.

    Entities of the same kind that appear in exactly the same texts have identical co-occurrence counts with every
    term. Grouping them means a long list of addresses is joined to its terms once instead of once per address.
    """
    text_set_hashes = [bit_xor(xxhash64(lit(seed), "text_key")) for seed in range(2)]
    group_key = concat_ws(":", "kind", *text_set_hashes).alias("group")
    return (
        _explode_entities(texts)
        .groupBy("entity", "kind")
        .agg(F.sum("copies").alias("with_entity"), group_key)
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct ``term``, flagging whether it occurs ``outside`` the entity spans."""

    def flag_terms(terms: Column, is_outside: bool) -> Column:
        return transform(
            terms,
            lambda term: struct(term.alias("term"), lit(is_outside).alias("outside")),
        )

    flagged_terms = bind_once(
        array_distinct(transform("terms.value", lambda term: lower(term))),
        lambda terms: concat(
            flag_terms(terms, True), flag_terms(array_except("words", terms), False)
        ),
    )
    return texts.select("text_key", "copies", inline_outer(flagged_terms))


def _count_docs_per_term(texts: DataFrame) -> DataFrame:
    """For each ``term``, count the documents that contain both it and at least one entity (``exposed``)."""
    return _explode_terms(texts).groupBy("term").agg(F.sum("copies").alias("exposed"))


def _disclosure_score(joint_count: Column, entity_count: Column, n_docs: int) -> Column:
    p_entity_given_term = least(joint_count / col("with_term"), lit(1.0))
    return 1 + try_divide(log(p_entity_given_term), log(lit(n_docs) / entity_count))


def _max_disclosure_per_term(disclosures: DataFrame) -> DataFrame:
    """Keep the strongest disclosure per ``term``, including its ``remove`` flag and the entity kind it ``reveals``."""
    strongest = F.max(struct("remove", "disclosure", "named", "reveals"))
    return (
        disclosures.groupBy("term")
        .agg(strongest.alias("strongest"))
        .select("term", "strongest.*")
    )


def _find_other_texts_with_terms(
    terms: DataFrame, docs: DataFrame, excluded_texts: DataFrame
) -> DataFrame:
    """Return the ``text_key`` of documents not in ``excluded_texts`` that contain any of the persisted ``terms``."""
    keyed_docs = docs.select(hash128(col("text")).alias("text_key"), "text")
    return (
        keyed_docs.select(
            "text_key", explode_outer(_extract_distinct_words()).alias("term")
        )
        .join(
            broadcast_if_small(terms.select("term"), _MAX_BROADCAST_TERMS),
            "term",
            "left_semi",
        )
        .select("text_key")
        .distinct()
        .join(excluded_texts, "text_key", "left_anti")
    )


def _canonical_entity_key(entity: Column) -> Column:
    """Hash the normalised entity. The key is a string because Spark deduplicates binary arrays in quadratic time."""
    is_number = entity["kind"].isin("card", "phone")
    normalised = when(is_number, _extract_digits(entity["value"])).otherwise(
        lower(entity["value"])
    )
    return base64(hash128(concat(entity["kind"], normalised)))


def _redaction_placeholder(found: Column, _: Column) -> Column:
    return (
        when(found["kind"] == REMOVED, "")
        .when(
            found["kind"] == GENERALISED,
            format_string("[%s_DETAIL]", upper(found["value"])),
        )
        .otherwise(format_string("[%s]", upper(found["kind"])))
    )
