"""Brute-force reference implementations of the text operators, over ``(id, text)`` rows."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(
    text: str | None, pattern: str = WORD_PATTERN, lower: bool = False
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def windows(tokens: list[str], width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def shingle_set(tokens: list[str], width: int) -> set[tuple]:
    return set(windows(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicates(rows: list[tuple]) -> Counter:
    docs = [
        (doc_id, set(map(hash, shingle_set(words(text, lower=True), 5))))
        for doc_id, text in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in docs if doc[0] is not None], 2
    ):
        overlap = (
            len(left & right)
            if 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right))
            else 0
        )
        if (
            overlap
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and right_id not in clusters[left_id]
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return Counter(
        (doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(clusters[doc_id]))
        for doc_id, shingles in docs
    )


def compute_contamination(
    rows: list[tuple], items: list[tuple], width: int = 10
) -> Counter:
    inverted_index = defaultdict(set)
    for item_id, text in items:
        for window in shingle_set(words(text, ALPHANUMERIC_PATTERN, lower=True), width):
            inverted_index[window].add(item_id)
    lengths = set(map(len, inverted_index))
    result = Counter()
    for doc_id, text in rows:
        tokens = words(text, ALPHANUMERIC_PATTERN, lower=True)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(tokens, length)):
                if window in inverted_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(map(str, inverted_index[window] - {None}))
        result[
            doc_id,
            len(tokens),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_ids)),
            bool(hit_positions),
        ] += 1
    return result


def without_repeated_passages(rows: list[tuple], width: int = 13) -> Counter:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, words(text))
        for doc_id, text in rows
    ]
    min_rank, result = {}, Counter()
    for _, rank, tokens in sorted(docs, key=lambda doc: -doc[1]):
        min_rank |= dict.fromkeys(windows(tokens, width), rank)
    for doc_id, rank, tokens in docs:
        starts = [
            start
            for start, window in enumerate(windows(tokens, width))
            if min_rank[window] < rank
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        boundaries = sorted(removed ^ {position + 1 for position in removed})
        deduplicated_text = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        result[
            doc_id,
            len(tokens),
            len(removed),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            deduplicated_text,
        ] += 1
    return result


def compute_quality_metrics(text: str | None) -> tuple:
    """Return the counts of words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    starts = [
        start for start, window in enumerate(windows(tokens, 3)) if counts[window] > 1
    ]
    repeated = {start + offset for start in starts for offset in range(3)}
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(words(text, "[#*$%&|<>]")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> tuple:
    rules = {
        kind: rule
        for kind, rule in PII_RULES.items()
        if text and (kind != "email" or "@" in text)
    }
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[0]))
