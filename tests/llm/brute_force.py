"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(text: str | None, length: int) -> frozenset:
    tokens = words(ascii_lower(text))
    return frozenset(windows(tokens, min(length, len(tokens))) if tokens else ())


def similar_sets(sets: set[frozenset], threshold: float) -> list[tuple]:
    pairs = (
        (a, b, Fraction(len(a & b), len(a | b)))
        for a, b in combinations(sets - {frozenset()}, 2)
    )
    return [pair for pair in pairs if pair[2] >= Fraction(str(threshold))]


def similarity_classes(rows: list[tuple], length: int, threshold: float) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, length)) for doc_id, text in rows]
    clusters = {shingle_set: {shingle_set} for _, shingle_set in doc_shingles}
    for a, b, _ in similar_sets(set(clusters), threshold):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_set),
            (
                min(
                    other_id
                    for other_id, other_set in doc_shingles
                    if other_set in clusters[shingle_set]
                )
                if shingle_set
                else doc_id
            ),
        )
        for doc_id, shingle_set in doc_shingles
    ]


def text_statistics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_substrings(rows: list[tuple], length: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        tokens, duplicate_positions = words(text), set()
        for start, ngram in enumerate(windows(tokens, length)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + length))
            seen.add(ngram)
        deduplicated[doc_id] = [
            token for pos, token in enumerate(tokens) if pos not in duplicate_positions
        ]
    return deduplicated


def overlap(text: str | None, items: list[tuple], length: int) -> tuple[int, int, list]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    ids_by_ngram = {}
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        for ngram in (
            windows(item_tokens, min(length, len(item_tokens))) if item_tokens else ()
        ):
            ids_by_ngram.setdefault(ngram, set()).add(item_id)
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, ids_by_ngram)):
        for start, ngram in enumerate(windows(tokens, size)):
            if ngram in ids_by_ngram:
                matched_positions.update(range(start, start + size))
                matched_ids |= ids_by_ngram[ngram]
    return len(tokens), len(matched_positions), sorted(matched_ids - {None})


def find_high_confidence_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collocations(rows: list[tuple], max_words: int, min_count: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for group, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            totals[group] += len(tokens)
            counts.update(
                (group, ngram)
                for size in range(1, max_words + 1)
                for ngram in windows(tokens, size)
            )
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    subsumed = {
        (group, subphrase)
        for (group, phrase), n in candidates.items()
        for size in range(2, len(phrase))
        for subphrase in windows(phrase, size)
        if 100 * n >= 80 * counts[group, subphrase]
    }
    result = []
    for group, phrase in candidates.keys() - subsumed:
        n = counts[group, phrase]
        split_counts = [
            (counts[group, phrase[:k]], counts[group, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        min_dice_split = min(
            split_counts, key=lambda split: 2_000_000 * n // sum(split)
        )
        result.append(
            (
                group,
                " ".join(phrase),
                n,
                totals[group],
                2_000_000 * n // sum(min_dice_split),
                *min_dice_split,
            )
        )
    return result
