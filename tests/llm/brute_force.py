"""Brute-force reference implementations of the corpus operators, sharing no code with the production versions."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(words, width=5):
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def shingle_sets(rows, width=5):
    return [
        shingles(WORD_PATTERN.findall((text or "").encode().lower().decode()), width)
        for _, text in rows
    ]


def jaccard_link_counts(rows, percent=75):
    sets = shingle_sets(rows)
    return [
        sum(100 * len(a & b) >= percent * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]


def jaccard_groups(rows, percent=75, width=5):
    sets = shingle_sets(rows, width)
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(sets[a] & sets[b]) >= percent * len(
            sets[a] | sets[b]
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, sets, group_ids)
    ]


def quality_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def remove_duplicate_spans(rows, window=100):
    """Return (doc_id, byte count, removed byte count, removed span count, kept bytes) per row. IDs must be unique."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removed_mask[i : i + window] = b"\x01" * window
            seen.add(data[i : i + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                len(re.findall(b"\x01+", removed_mask)),
                kept_bytes,
            )
        )
    return results


def find_contained_items(texts, items, percent=75):
    def tokenize(value):
        return re.findall(
            r"[^\W_]+", re.sub("[ぁ-ゖ一-鿿]", r" \g<0> ", (value or "").lower())
        )

    def match_items(words):
        doc_shingles = set().union(*(shingles(words, width) for width in range(1, 6)))
        overlaps = [
            (item_id, len(doc_shingles & item), len(item))
            for item_id, item in shingled_items
            if item
        ]
        return sorted(
            (item_id, shared / size)
            for item_id, shared, size in overlaps
            if 100 * shared >= percent * size
        )

    shingled_items = [
        (item_id, shingles(tokenize(item))) for item_id, item in set(items)
    ]
    return [match_items(tokenize(text)) for text in texts]


@cache
def bigrams(passage):
    return set(
        pairwise(re.findall(r"[^\W_]+", passage.lower().replace("licenc", "licens")))
    )


def licenses(text, templates, min_dice=0.8):
    text, best_scores = text or "", {}
    template_bigrams = [
        (name, bigrams(template_text)) for name, template_text in templates
    ]
    passages = [
        text,
        *re.split(r"\n[^\w\n]*\n", text),
        *text.split("\n"),
        *re.split(r"[.!?]\s|\n", text),
    ]
    for candidate in map(bigrams, passages):
        neg_dice, name = min(
            (-2 * len(candidate & template) / (len(candidate) + len(template)), name)
            for name, template in template_bigrams
        )
        if -neg_dice >= min_dice:
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    runs = list(_find_matching_runs(text, template_bigrams, min_dice))
    for name, _, dice, shared in runs:
        if not any(
            other_dice > dice and shared <= other_template
            for _, other_template, other_dice, _ in runs
        ):
            best_scores[name] = max(best_scores.get(name, 0), dice)
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def _find_matching_runs(text, templates, min_dice):
    templates = [
        (name, template)
        for name, template in templates
        if 2 * len(template & bigrams(text)) >= min_dice * len(template)
    ]
    sentences = re.split(r"[.!?]\s|\n", text) if templates else []
    for first in range(len(sentences)):
        for last in range(first, len(sentences)):
            candidate = bigrams(" ".join(sentences[first : last + 1]))
            if all(
                min_dice * len(candidate) > 2 * len(template)
                for _, template in templates
            ):
                break
            scores = [
                (
                    -2 * len(candidate & template) / (len(candidate) + len(template)),
                    name,
                    template,
                )
                for name, template in templates
            ]
            neg_dice, name, best_template = min(scores, key=lambda score: score[:2])
            if -neg_dice >= min_dice:
                yield name, best_template, -neg_dice, candidate & best_template


def _extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PERSONAL_DATA_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(part) <= 255 for part in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def build_span_report(text, rules):
    """Return a tuple of the match count per kind and the span list's checksum, followed by the span list."""
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    formatted_spans = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
    counts = Counter(kind for *_, kind in spans)
    return (
        *(counts[kind] for kind in rules),
        hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
    ), formatted_spans
