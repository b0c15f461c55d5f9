"""Recognising licences by their wording, with built-in functions only.

A licence may be a whole file, a header or a single sentence. So the whole text, each paragraph, each line and each
sentence is a *passage*. A passage is reduced to its set of word bigrams, ignoring case, punctuation and comment
markers, and compared with templates by the Dice coefficient 2 |A ∩ B| / (|A| + |B|). That can reach t only if
2 min(|A|, |B|) >= t (|A| + |B|), which rules out most templates by their size alone.

A licence may also stretch over several paragraphs or lines of a longer text. So every *run* of consecutive sentences
is compared too, which includes all runs of lines and of paragraphs. A run is followed until it has more bigrams
foreign to the templates than any match can have, so the work is linear in the length of the text.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    concat,
    element_at,
    exists,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from farelake.functions.arrays import bind_once
from farelake.llm.license_templates import get_standard_templates
from farelake.llm.workspace import text_or_empty

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s|\n"
# What ends a paragraph (a line without a word), a line, and a sentence.
_PASSAGE_BREAK_PATTERNS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", _SENTENCE_BREAK_PATTERN)
_TEMPLATES_TYPE = "array<struct<number: int, license: string, bigrams: array<string>>>"
_RUNS_TYPE = "array<struct<familiar: array<string>, foreign: array<string>>>"
_RUN_MATCHES_TYPE = (
    "array<struct<license: string, number: int, rivals: array<int>, negated: double>>"
)
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Per row, ``doc_id`` and ``licenses``: each ``license`` found with its best ``dice``, best first.

    ``templates`` are pairs of licence and wording, by default the standard ones. A passage counts only for its
    closest template, so that related licences aren't reported together. Ties go to the first licence by name. For
    the same reason a run doesn't count if all that it shares with its template is also in a template that the text
    matches better: the end of the GPL-3.0 notice is no sign of GPL-2.0.

    Nothing is shuffled, and rows are independent, so null and repeated ids pass through. A null text, or a template
    of fewer than two words, matches nothing. An empty table gives an empty result.
    """
    wordings = get_standard_templates() if templates is None else templates
    prepared = [
        (name, sorted(set(pairwise(_tokenize_template(wording)))))
        for name, wording in wordings
    ]
    prepared = [(name, bigrams) for name, bigrams in prepared if bigrams]
    listed = [
        {
            "number": number,
            "license": name,
            "bigrams": [" ".join(pair) for pair in bigrams],
        }
        for number, (name, bigrams) in enumerate(prepared)
    ]
    catalogue = from_json(lit(json.dumps(listed)), _TEMPLATES_TYPE)
    known = list(
        map(
            lit,
            sorted({bigram for template in listed for bigram in template["bigrams"]}),
        )
    )
    telling = sorted(
        {
            word
            for _, bigrams in prepared
            for word in _select_prefilter_words(bigrams, min_dice)
        }
    )

    def may_match(words: Column) -> Column:
        return exists(words, lambda word: word.isin(telling))

    def divided(bigrams: Column) -> Column:
        """Only bigrams that some template has can be shared, which tightens the size bound."""
        return bind_once(
            F.filter(bigrams, lambda bigram: bigram.isin(known)),
            lambda familiar: struct(
                familiar.alias("familiar"),
                array_except(bigrams, familiar).alias("foreign"),
            ),
        )

    def bigrams_of(words: Column) -> Column:
        return bind_once(_distinct_bigrams(words), divided)

    def matches_among(text: Column, possible: Column) -> Column:
        def closest(words: Column) -> Column:
            match = bind_once(
                bigrams_of(words),
                lambda bigrams: _best_template_match(bigrams, possible, min_dice),
            )
            return when(may_match(words), match)

        passages = array_distinct(
            concat(
                array(text), *(split(text, mark) for mark in _PASSAGE_BREAK_PATTERNS)
            )
        )
        in_passages = array_compact(
            transform(passages, lambda passage: bind_once(_tokenize(passage), closest))
        )
        in_runs = bind_once(
            _match_runs(text, bigrams_of, possible, min_dice), _drop_subsumed_matches
        )
        matches = concat(
            transform(in_passages, _to_sortable_match),
            transform(in_runs, _to_sortable_match),
        )
        return when(
            F.size(possible) > 0,
            bind_once(sort_array(matches), _best_match_per_license),
        )

    def found_in(text: Column) -> Column:
        whole = bind_once(_tokenize(text), bigrams_of)
        possible = bind_once(
            whole,
            lambda bigrams: _filter_candidate_templates(bigrams, catalogue, min_dice),
        )
        matches = bind_once(possible, lambda some: matches_among(text, some))
        return coalesce(when(may_match(_tokenize(text)), matches), array())

    normalised = replace(lower(text_or_empty()), lit("licenc"), lit("licens"))
    return docs.select("doc_id", bind_once(normalised, found_in).alias("licenses"))


def _tokenize_template(wording: str) -> list[str]:
    return re.findall(r"[^\W_]+", wording.lower().replace("licenc", "licens"))


def _select_prefilter_words(
    bigrams: list[tuple[str, str]], min_dice: float
) -> list[str]:
    """Long words of a template, of which a matching passage must have one, since it may lack only so many bigrams."""
    needed = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - _TOLERANCE)
    longer_words = sorted(
        (max(pair, key=len) for pair in bigrams), key=len, reverse=True
    )
    return longer_words[: len(bigrams) - needed + 1]


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _distinct_bigrams(words: Column) -> Column:
    pairs = transform(
        words, lambda word, at: concat(word, lit(" "), get(words, at + 1))
    )
    return array_distinct(array_compact(pairs))


def _dice_coefficient(shared: Column, size: Column, template: Column) -> Column:
    return 2 * shared / (size + F.size(template["bigrams"]))


def _bigram_count(bigrams: Column) -> Column:
    return F.size(bigrams["familiar"]) + F.size(bigrams["foreign"])


def _filter_candidate_templates(
    bigrams: Column, catalogue: Column, min_dice: float
) -> Column:
    """The templates of which a text has so many bigrams that some part of it may match."""

    def within_reach(template: Column) -> Column:
        shared = F.size(array_intersect(template["bigrams"], bigrams["familiar"]))
        return bind_once(
            shared,
            lambda count: _dice_coefficient(count, count, template)
            >= min_dice - _TOLERANCE,
        )

    return F.filter(catalogue, within_reach)


def _best_template_match(bigrams: Column, templates: Column, min_dice: float) -> Column:
    """The best match with the bigrams that are ``shared``, or null."""
    familiar = bigrams["familiar"]
    size = _bigram_count(bigrams)
    floor = min_dice - _TOLERANCE

    def fits(template: Column) -> Column:
        return (
            _dice_coefficient(
                least(F.size(familiar), F.size(template["bigrams"])), size, template
            )
            >= floor
        )

    def scored(template: Column) -> Column:
        return bind_once(
            array_intersect(familiar, template["bigrams"]),
            lambda shared: struct(
                (-_dice_coefficient(F.size(shared), size, template)).alias("negated"),
                template["license"].alias("license"),
                template["number"].alias("number"),
                shared.alias("shared"),
            ),
        )

    matches = transform(F.filter(templates, fits), scored)
    return array_min(F.filter(matches, lambda match: -match["negated"] >= floor))


def _match_runs(
    text: Column,
    bigrams_of: Callable[[Column], Column],
    templates: Column,
    min_dice: float,
) -> Column:
    """The best run per template and ``rivals``, the templates that have all the run's shared bigrams."""
    longest = array_max(
        transform(templates, lambda template: F.size(template["bigrams"]))
    )

    def joined(run: Column, more: Column) -> Column:
        return struct(
            *(
                array_union(run[part], more[part]).alias(part)
                for part in ("familiar", "foreign")
            )
        )

    def still_open(runs: Column) -> Column:
        """Each run includes the next. If their sizes are equal then so are they, and one is enough."""

        def may_grow_into_match(run: Column, at: Column) -> Column:
            best_dice = bind_once(
                2 * longest, lambda shared: shared / (shared + F.size(run["foreign"]))
            )
            return (best_dice >= min_dice - _TOLERANCE) & ~_bigram_count(
                run
            ).eqNullSafe(_bigram_count(get(runs, at + 1)))

        return F.filter(runs, may_grow_into_match)

    def with_rivals(match: Column) -> Column:
        rivals = F.filter(
            templates,
            lambda one: F.size(array_except(match["shared"], one["bigrams"])) == 0,
        )
        return struct(
            match["license"].alias("license"),
            match["number"].alias("number"),
            rivals["number"].alias("rivals"),
            match["negated"].alias("negated"),
        )

    def best_of_each(matches: Column) -> Column:
        def is_first(match: Column, at: Column) -> Column:
            return ~match.dropFields("negated").eqNullSafe(
                get(matches, at - 1).dropFields("negated")
            )

        return F.filter(matches, is_first)

    def progress(last_word: Column, runs: Column, matches: Column) -> Column:
        return struct(
            last_word.alias("last_word"), runs.alias("runs"), matches.alias("matches")
        )

    def advance(so_far: Column, words: Column) -> Column:
        def extended(added: Column) -> Column:
            return concat(
                transform(so_far["runs"], lambda run: joined(run, added[0])),
                array(added[1]),
            )

        def compared(runs: Column) -> Column:
            found = array_compact(
                transform(
                    runs, lambda run: _best_template_match(run, templates, min_dice)
                )
            )
            matches = sort_array(
                concat(so_far["matches"], transform(found, with_rivals))
            )
            return progress(
                element_at(words, -1), runs, bind_once(matches, best_of_each)
            )

        # Runs that go on also gain the bigram across the break. The one that starts here doesn't.
        added = transform(
            array(concat(array(so_far["last_word"]), words), words), bigrams_of
        )
        return bind_once(bind_once(bind_once(added, extended), still_open), compared)

    sentences = F.filter(
        transform(split(text, _SENTENCE_BREAK_PATTERN), _tokenize),
        lambda words: F.size(words) > 0,
    )
    start = progress(
        lit(None).cast("string"),
        array().cast(_RUNS_TYPE),
        array().cast(_RUN_MATCHES_TYPE),
    )
    return aggregate(sentences, start, advance)["matches"]


def _drop_subsumed_matches(matches: Column) -> Column:
    def explains(better: Column, match: Column) -> Column:
        return (better["negated"] < match["negated"]) & array_contains(
            match["rivals"], better["number"]
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: explains(other, match))
    )


def _to_sortable_match(match: Column) -> Column:
    """A match as a struct that sorts best first."""
    return struct(match["negated"].alias("negated"), match["license"].alias("license"))


def _best_match_per_license(matches: Column) -> Column:
    def best(name: Column) -> Column:
        match = element_at(
            matches, array_position(matches["license"], name).cast("int")
        )
        return struct(name.alias("license"), (-match["negated"]).alias("dice"))

    return transform(array_distinct(matches["license"]), best)
