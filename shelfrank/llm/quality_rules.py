"""Heuristic quality rules, computed as a ledger of metrics and failure flags using only column expressions.

The texts are scanned once. A policy is a bitmask over the flags, so a stored ledger is enough to evaluate any
policy version, and each rule's contribution to it, without rereading the texts.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    least,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.frames import build_report_rows
from shelfrank.llm.corpus import select_texts
from shelfrank.llm.expressions import let, evaluate_once, total
from shelfrank.llm.words import WORD_PATTERN
from shelfrank.sources.files import write_new_table

REPEAT_WINDOW_WORDS = 3  # n-gram size used to detect repetition
POSITION_BITS = 32
BULLET_PREFIXES = ("- ", "* ", "• ")

# Failure condition per rule. Append only: a rule's index here is its bit position, which is persisted in ledgers.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * dup_line_chars > 40 * n_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 14 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
# Rules enforced by each policy version. Released versions must not change.
POLICIES = {
    "v1": ("few_words", "repeated_words"),
    "v2": (
        "few_words",
        "repeated_words",
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
    ),
    "v3": tuple(RULES)[:9],
}
BASE_POLICY, CURRENT_POLICY = "v1", "v3"


def build_ledger(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, full-text metrics and ``failures``, a bitmask of the failed ``RULE_BITS``.

    A null or empty text scores 0 on every metric and fails only ``few_words``. Rows are evaluated independently,
    so null and duplicate ids pass through. Other columns are ignored, and empty input yields an empty ledger.
    """
    text = col("text")
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = let(
        all_words,
        lambda words: let(
            nonblank_lines, lambda lines: _compute_text_metrics(text, words, lines)
        ),
    )
    bits = (
        expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    failures = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return (
        select_texts(documents)
        .select("doc_id", evaluate_once(metrics))
        .withColumn("failures", failures)
    )


def write_ledger(documents: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``build_ledger`` as a table and read it back. Fails if ``output_path`` exists."""
    write_new_table(build_ledger(documents), output_path)
    return documents.sparkSession.read.parquet(output_path)


def passes_policy(policy: str = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for ledger rows that pass the given policy version."""
    return _failure_bits(POLICIES[policy]) == 0


def compute_rule_ablations(
    ledger: DataFrame, policies: Mapping[str, Iterable[str]] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the documents and words that pass the policy, fail the rule, or fail only that rule.

    The ledger is pre-aggregated by failure bitmask, so any number of policies takes a single scan. An empty
    ledger yields the same rows with zero counts.
    """
    mask_counts = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def build_row(policy: str, rule: str) -> dict:
        violations = _failure_bits(policies[policy])
        cases = {
            "kept": violations == 0,
            "failed": _failure_bits([rule]) != 0,
            "regained": violations == RULE_BITS[rule],
        }
        return {"policy": policy, "rule": rule} | {
            f"{case}_{unit}": coalesce(F.sum(when(condition, col(unit))), lit(0))
            for case, condition in cases.items()
            for unit in ("documents", "words")
        }

    return build_report_rows(
        mask_counts,
        (
            build_row(policy, rule)
            for policy, rules in policies.items()
            for rule in rules
        ),
    )


def _failure_bits(rules: Iterable[str]) -> Column:
    return col("failures").bitwiseAND(sum(RULE_BITS[name] for name in set(rules)))


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def sum_lengths(strings: Column) -> Column:
        return length(concat_ws("", strings))

    metrics = {
        "n_chars": length(text),
        "n_words": size(words),
        "word_chars": sum_lengths(words),
        "n_letters": count_chars(r"[\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "dup_line_chars": sum_lengths(lines) - sum_lengths(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(
                lines, lambda line: F.left(ltrim(line), lit(2)).isin(*BULLET_PREFIXES)
            )
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as integers, with a short hash in the high
    bits and the position in the low bits. Only the few with a duplicate hash are sorted again as text, which
    rules out hash collisions and makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), POSITION_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("first")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(
                    get(starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS)
                ),
            )
        )

    packed_ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW_WORDS), pack_ngram
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, POSITION_BITS)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["text"]
    )
    return when(
        size(words) > REPEAT_WINDOW_WORDS,
        let(sort_array(duplicates["first"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)
