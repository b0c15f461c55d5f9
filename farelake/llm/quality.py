"""Filtering documents by how far they are from ordinary text of their language. Built-in functions only.

A document gives two histograms: of its characters by class, and of its words over its language's most common
ones. Each is compared with the language's average by Jensen-Shannon distance. Shouting, symbol noise, keyword lists
and tables stand out in at least one, and no word list or rule is written for any particular language.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    find_in_set,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from farelake.functions.arrays import bind_once, total
from farelake.llm.workspace import broadcast_if_small, persist_to_table, text_or_empty
from farelake.operators.skew import skew_join_aggregate

# Lower-case and caseless letters, white space, capitals, sentence punctuation and digits. One more bin takes the rest.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\s\p{Z}",
    r"\p{Lu}\p{Lt}",
    r".,;:?'\"()\-‘’“”。、，",
    r"\p{N}",
)

_REPEAT_WINDOW = 8
_SHORT_WORD_BYTES = 4
_NUM_WORD_BUCKETS = 1024
_UNBUCKETED = -1
# Common words are looked up in a comma-separated list. No word holds a tab, so one can stand for its commas.
_COMMA_PLACEHOLDER = "\t"
# Together these bound the bytes of a broadcast reference.
_MAX_COMMON_WORD_BYTES = 32
_MAX_BROADCAST_LANGUAGES = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition guards, followed by the two distances.

    A document fails the guards with fewer than ``min_words`` words, or with over ``max_repeat_percent`` of them in
    8-word windows that occur twice in it. The others make up their language's reference. A distance may exceed its
    limit by what chance explains at the document's length, and words are compared only from ``min_words_compared``
    on. A language needs ``min_reference_documents`` for its reference to be used.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 16
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3
    min_words_compared: int = 50
    min_reference_documents: int = 10

    def assess(self, docs: DataFrame) -> DataFrame:
        """Per row of ``doc_id``, ``text`` and ``lang``: its counts, ``base_failed``, ``kept`` and both distances.

        Words are what ASCII white space separates. The counts are ``n_words``, ``word_chars``, ``n_symbols``
        (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words``.

        A null text has no words and fails the guards. Rows without a language share a reference for characters, and
        their words aren't compared. A distance that isn't taken is null and counts in the document's favour. Every
        row is a document, whatever its id. Equally common words are ranked alphabetically. An empty table gives an
        empty result.
        """
        text = make_valid_utf8(text_or_empty())
        texts = docs.select(
            "doc_id", coalesce("lang", lit("")).alias("lang"), text.alias("text")
        )
        common = broadcast_if_small(
            persist_to_table(most_common_words(texts, self.common_words)),
            _MAX_BROADCAST_LANGUAGES,
        )
        profiles = persist_to_table(self._profiles(texts.join(common, "lang", "left")))
        references = broadcast_if_small(
            persist_to_table(self._references(profiles)), _MAX_BROADCAST_LANGUAGES
        )

        words_compared = (col("n_words") >= self.min_words_compared) & (
            col("lang") != ""
        )
        compared = profiles.join(references, "lang", "left").withColumns(
            {
                "character_distance": jensen_shannon_distance(
                    col("characters"), col("usual_characters")
                ),
                "word_distance": when(
                    words_compared,
                    jensen_shannon_distance(col("words"), col("usual_words")),
                ),
            }
        )
        kept = (
            ~col("base_failed")
            & _is_within_distance_limit(
                "character_distance",
                self.max_character_distance,
                len(CHARACTER_CLASSES),
                "word_chars",
            )
            & _is_within_distance_limit(
                "word_distance", self.max_word_distance, self.common_words, "n_words"
            )
        )
        counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return compared.select(
            "doc_id",
            *counts,
            "base_failed",
            kept.alias("kept"),
            "character_distance",
            "word_distance",
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """The counts and both histograms of each document, from its own row."""
        text = col("text")

        def word_profile(words: Column) -> Column:
            return struct(
                size(words).cast("bigint").alias("n_words"),
                length(array_join(words, "")).cast("bigint").alias("word_chars"),
                _count_repeated_words(words).alias("n_repeat_words"),
                _normalize_counts(
                    _count_common_words(words, col("common"), self.common_words)
                ).alias("words"),
            )

        def character_profile(unusual: Column) -> Column:
            """``unusual`` is the text without a to z and spaces, so the dearer patterns have little left to read."""
            spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
            plain = array(octet_length(text) - octet_length(unusual) - spaces, spaces)
            others = _count_character_classes(unusual, CHARACTER_CLASSES)
            counts = zip_with(
                others, plain, lambda some, more: some + coalesce(more, lit(0))
            )
            return struct(
                regexp_count(unusual, lit("[#*$%&|<>]"))
                .cast("bigint")
                .alias("n_symbols"),
                _normalize_counts(counts).alias("characters"),
            )

        lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        repeated_lines = bind_once(
            lines, lambda found: size(found) - size(array_distinct(found))
        )
        profiles = texts.select(
            "doc_id",
            "lang",
            "text",
            inline(
                transform(
                    array(_tokenize(text, comma=_COMMA_PLACEHOLDER)), word_profile
                )
            ),
            repeated_lines.cast("bigint").alias("n_dup_lines"),
        )
        unusual = regexp_replace(text, "[a-z ]+", "")
        profiles = profiles.select(
            "*", inline(transform(array(unusual), character_profile))
        ).drop("text")
        repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return profiles.withColumn(
            "base_failed", (col("n_words") < self.min_words) | repetitive
        )

    def _references(self, profiles: DataFrame) -> DataFrame:
        """The mean histograms per language. Each document has one vote, so a very long one can't set the norm."""

        def mean(histogram: str, bins: int) -> Column:
            return array(*(avg(col(histogram)[n]) for n in range(bins))).alias(
                f"usual_{histogram}"
            )

        references = (
            profiles.where(~col("base_failed"))
            .groupBy("lang")
            .agg(
                F.count("*").alias("documents"),
                mean("characters", len(CHARACTER_CLASSES) + 1),
                mean("words", self.common_words + 1),
            )
        )
        return references.where(col("documents") >= self.min_reference_documents)


def most_common_words(texts: DataFrame, count: int) -> DataFrame:
    """Per ``lang``, its ``count`` most ``common`` words over all of ``text``, in order. Ties go by the alphabet.

    Most of a vocabulary is long, rare words. They are first counted in pools, by hash. No word is more frequent than
    its pool, so only the pools that could beat a leading short word are counted again, word by word.
    """
    word, occurrences = col("word"), col("count")
    is_short = octet_length(word) <= _SHORT_WORD_BYTES
    pool = when(is_short, _UNBUCKETED).otherwise(
        pmod(F.hash(word), lit(_NUM_WORD_BUCKETS))
    )

    def words_of(rows: DataFrame) -> DataFrame:
        words = rows.withColumn("word", explode(_tokenize(col("text"))))
        return words.where(octet_length(word) <= _MAX_COMMON_WORD_BYTES)

    def leading(counts: DataFrame) -> DataFrame:
        place = row_number().over(
            Window.partitionBy("lang").orderBy(occurrences.desc(), word)
        )
        return counts.select("lang", word, occurrences, place.alias("place")).where(
            col("place") <= count
        )

    keys = "lang", when(is_short, word).otherwise("").alias("word"), pool.alias("pool")
    tallies = persist_to_table(words_of(texts).groupBy(*keys).count())
    short = leading(tallies.where(col("pool") == _UNBUCKETED))
    bars = short.where(col("place") == count).select("lang", occurrences.alias("bar"))
    pools = skew_join_aggregate(
        tallies.where(col("pool") != _UNBUCKETED), bars, ["lang"], "left"
    )
    rivals = pools.where(occurrences >= coalesce("bar", lit(0)))
    rivals = persist_to_table(
        rivals.groupBy("lang").agg(collect_list("pool").alias("pools"))
    )

    contested = texts.join(broadcast_if_small(rivals, _MAX_BROADCAST_LANGUAGES), "lang")
    long = (
        words_of(contested)
        .where(array_contains("pools", pool))
        .groupBy("lang", word)
        .count()
    )
    in_order = sort_array(collect_list(struct("place", word)))
    return (
        leading(short.drop("place").union(long))
        .groupBy("lang")
        .agg(in_order["word"].alias("common"))
    )


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """The square root of the divergence in bits: 0 for equal distributions and 1 for disjoint ones."""

    def contribution(p: Column, q: Column) -> Column:
        own, other = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (own + other) / 2

    return sqrt(F.abs(total(zip_with(shares, reference, contribution), "double")))


def _is_within_distance_limit(
    distance: str, limit: float, free_bins: int, sample_size: str
) -> Column:
    """A sample of n from the reference itself has an expected divergence of about free_bins / (8 n ln 2)."""
    chance = try_divide(lit(free_bins / (8 * math.log(2))), col(sample_size))
    return coalesce(col(distance) ** 2 <= limit**2 + chance, lit(True))


def _tokenize(text: Column, comma: str | None = None) -> Column:
    spaced = regexp_replace(text, r"[\t-\r]", " ")
    return array_remove(
        split(replace(spaced, lit(","), lit(comma)) if comma else spaced, " "), ""
    )


def _normalize_counts(counts: Column) -> Column:
    def divide(values: Column) -> Column:
        return bind_once(
            total(values),
            lambda whole: when(
                whole > 0, transform(values, lambda count: count / whole)
            ),
        )

    return bind_once(counts, divide)


def _count_character_classes(text: Column, classes: Sequence[str]) -> Column:
    """Each class is cut out of what the earlier ones have left, so only the first one scans the whole text."""
    if not classes:
        return array(length(text))
    return bind_once(
        regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: concat(
            array(length(text) - length(rest)),
            _count_character_classes(rest, classes[1:]),
        ),
    )


def _count_common_words(words: Column, common: Column, bins: int) -> Column:
    """The number of other words, followed by the count of each common one."""

    def tally(places: Column) -> Column:
        counts = (
            size(places) - size(array_remove(places, place))
            for place in range(1, bins + 1)
        )
        return array(size(words) - size(places), *counts)

    listed = translate(array_join(common, " "), ", ", f"{_COMMA_PLACEHOLDER},")
    places = bind_once(
        listed, lambda known: transform(words, lambda word: find_in_set(word, known))
    )
    return bind_once(array_remove(places, 0), tally)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Windows are compared by 64-bit hashes, built up from pairs and fours. Only texts that have a repeat are sorted.
    """

    def doubled(phrases: Column, width: int) -> Column:
        count = greatest(size(phrases) - width, lit(0))
        return zip_with(
            F.slice(phrases, 1, count),
            F.slice(phrases, width + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return one["window"].isin(
                get(ordered, at - 1)["window"], get(ordered, at + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, at: least(
                    get(starts, at + 1) - start, lit(_REPEAT_WINDOW)
                ),
            )
        )

    def count(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, at: struct(window.alias("window"), at.alias("start")),
        )
        repeats = bind_once(bind_once(sort_array(numbered), repeated_starts), covered)
        return when(size(array_distinct(windows)) < size(windows), repeats).otherwise(0)

    fours = bind_once(doubled(words, 1), lambda pairs: doubled(pairs, 2))
    return bind_once(bind_once(fours, lambda phrases: doubled(phrases, 4)), count)
