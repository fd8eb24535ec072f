"""Detect and mask personal data (PII) using only column expressions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context keywords raise or lower their scores.
All patterns run in linear time and constant stack space: they use possessive quantifiers and do not retry
within a run of characters that has already failed to match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from shelfrank.llm.corpus import select_texts
from shelfrank.llm.expressions import let, evaluate_once, prefix_scan, total

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20  # characters
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5
NEGATIVE_CONTEXT_PATTERN = "order|invoice|serial|tracking|isbn|sku|version|build|ticket"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _weighted_digit_sum(
    match: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, position)`` over all digits, where the rightmost digit has position 0."""
    reversed_digits = split(reverse(_extract_digits(match)), "")
    return total(
        transform(
            reversed_digits,
            lambda digit, position: weight_fn(F.ascii(digit) - ord("0"), position),
        )
    )


def is_card(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.length(_extract_digits(match)).between(12, 19) & (
        _weighted_digit_sum(match, luhn_term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """Validate the ISO 13616 checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_routing_number(match: Column) -> Column:
    """Validate the US routing number checksum: the digits, weighted 3, 7, 1, must sum to a multiple of 10."""
    return (
        _weighted_digit_sum(
            match, lambda digit, position: digit * lit([1, 7, 3])[position % 3]
        )
        % 10
        == 0
    )


def is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_ssn(match: Column) -> Column:
    """Reject number ranges that are never issued as US social security numbers."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


def _build_iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(alternatives)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of personal data."""

    kind: str
    pattern: str
    hint: str  # cheap prefilter regex that every match contains; texts without it are skipped
    is_valid: Callable[[Column], Column]
    score: float  # base score of a valid match, before context adjustment
    cues: str  # context keywords that raise the score, separated by "|"


# These base scores are high enough that negative context cannot push them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: lit(True),
        0.9,
        "e-?mail|contact|write|reply",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        is_ip,
        0.85,
        "ip|address|host|client|login",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        is_card,
        0.85,
        "card|visa|mastercard|amex|credit|debit|cvv",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        is_phone,
        0.85,
        "(?:tele)?phone|tel|call|mobile|fax",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        _build_iban_pattern(),
        "[A-Z][A-Z][0-9][0-9]",
        is_iban,
        0.85,
        "iban|account|bank|transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9][0-9]-",
        is_ssn,
        0.5,
        "ssn|social security",
    ),
    Recognizer(
        "routing_number",
        r"(?<!\w)[0-9]{9}(?!\w)",
        "[0-9]{9}",
        is_routing_number,
        0.3,
        "routing|aba|rtn",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        "[0-9]{3}[ .-][0-9]{4}",
        is_phone,
        0.3,
        "(?:tele)?phone|tel|call|mobile|fax",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``spans`` (``start, end, kind, score``) scoring at least ``min_score``.

    Offsets are zero-based code points, and ``end`` is exclusive. The spans of each kind are its leftmost
    non-overlapping matches, excluding those that fail validation. Spans of different kinds may overlap; ties on
    ``start`` follow recognizer order.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows are processed independently,
    so null and duplicate ids pass through. Other columns are ignored, and empty input produces an empty result.
    """
    candidate_spans = concat(
        *(
            _spans(col("text"), *ranked_recognizer)
            for ranked_recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = sort_array(
        F.filter(candidate_spans, lambda span: span["score"] >= min_score)
    )
    fields = ("start", "end", "kind", "score")
    spans = transform(
        accepted_spans,
        lambda span: struct(*(span[name].alias(name) for name in fields)),
    )
    return select_texts(documents).select(
        "doc_id", "text", evaluate_once(struct(spans.alias("spans")))
    )


def mask_personal_data(detections: DataFrame) -> DataFrame:
    """Replace each span from ``find_personal_data`` in ``text`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Span offsets still refer to the original text.
    """
    spans = col("spans")

    def mask_text(characters: Column, masked_up_to: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(_index_range(start, end), lambda i: characters[i]), ""
            )

        def render_segment(span: Column, index: Column) -> Column:
            segment = concat(
                slice_text(masked_up_to[index], span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )
            return when(span["start"] >= masked_up_to[index], segment)

        suffix = slice_text(element_at(masked_up_to, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    running_max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    masked_text = let(
        split("text", ""),
        lambda characters: let(
            running_max_ends, lambda masked_up_to: mask_text(characters, masked_up_to)
        ),
    )
    return detections.withColumn(
        "text", when(size(spans) > 0, masked_text).otherwise(col("text"))
    )


def _index_range(start: Column, end: Column) -> Column:
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def _spans(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Return the spans of one recognizer's valid matches. Offsets are prefix sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = struct(
                (end - F.length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(_extract_context(matches, gaps, index), recognizer).alias(
                    "score"
                ),
            )
            return when(recognizer.is_valid(matches[index]), span)

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.filter(
            transform(prefix_scan(segment_lengths, add), build_span),
            lambda span: span.isNotNull(),
        )

    all_matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    all_gaps = split(text, recognizer.pattern)
    spans = let(
        all_matches,
        lambda matches: let(all_gaps, lambda gaps: locate_matches(matches, gaps)),
    )
    return when(text.rlike(recognizer.hint), spans).otherwise(array())


def _extract_context(matches: Column, gaps: Column, index: Column) -> Column:
    """Return the context window on both sides of a match.

    The window is assembled from neighbouring gaps and matches, because slicing by offset would rescan the text
    for every match. Each neighbour adds at least one character, so the window width bounds how many are needed.
    """

    def build_window(
        width: int,
        truncate: Callable,
        gap: Column,
        n_neighbours: Column,
        extend: Callable,
    ) -> Column:
        def extend_window(context: Column, step: Column) -> Column:
            return when(
                F.length(context) < width,
                truncate(extend(context, step + 1), lit(width)),
            ).otherwise(context)

        return aggregate(
            _index_range(lit(0), least(n_neighbours, lit(width))),
            truncate(gap, lit(width)),
            extend_window,
        )

    def prepend(context: Column, distance: Column) -> Column:
        return concat(gaps[index - distance], matches[index - distance], context)

    def append(context: Column, distance: Column) -> Column:
        return concat(context, matches[index + distance], gaps[index + distance + 1])

    before = build_window(CONTEXT_BEFORE, right, gaps[index], index, prepend)
    after = build_window(
        CONTEXT_AFTER, left, gaps[index + 1], size(matches) - index - 1, append
    )
    return concat_ws(" ", before, after)


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    has_positive_cue, has_negative_cue = (
        context.rlike(rf"(?i)\b(?:{cues})\b").cast("int")
        for cues in (recognizer.cues, NEGATIVE_CONTEXT_PATTERN)
    )
    score = recognizer.score + CONTEXT_WEIGHT * (has_positive_cue - has_negative_cue)
    return F.round(greatest(lit(0.0), least(lit(1.0), score)), 2)
