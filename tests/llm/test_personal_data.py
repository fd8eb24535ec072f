"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from shelfrank.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import brute_force
from tests.llm.corpora import row_multiset, make_documents_df


def assert_spans_match_reference(documents, rows):
    base_spans = F.filter("spans", lambda span: span.kind.isin(*brute_force.PII_RULES))
    result = find_personal_data(documents).select(
        "doc_id", transform(base_spans, lambda span: span.dropFields("score"))
    )
    assert row_multiset(result) == Counter(
        (doc_id, brute_force.find_pii_spans(text)) for doc_id, text in rows
    )


def test_base_spans_match_reference_regexes(documents, rows):
    assert_spans_match_reference(documents, rows)


def test_base_spans_match_reference_on_fuzzed_and_long_inputs(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789.-+@_ ()\n😀a",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "a@b.c",
        "+1 555 010",
        "00",
        "order ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        "1" * 3000 + ".1.1.1",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "+1" + " " * 50_000,
        "x@y.z, " * 20_000,
    ]
    assert_spans_match_reference(
        make_documents_df(spark, enumerate(texts)), list(enumerate(texts))
    )


def test_additional_pii_types_use_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 TODAY": [("iban", 0.85)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE89370400440532013001.": [],
        "routing 123456780": [("routing_number", 0.65)],
        "routing 123456781": [],
        "about 123456780": [],
        "my SSN is 123-45-6789": [("ssn", 0.85)],
        "my SSN is 666-45-6789": [],
        "invoice 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.65)],
        "size 212 555 0100": [],
        "card 4111111111111111": [("card", 1.0)],
        "order 4111111111111111": [("card", 0.5)],
    }
    result = find_personal_data(make_documents_df(spark, enumerate(cases))).collect()
    assert {
        row.text: [(span.kind, span.score) for span in row.spans] for row in result
    } == cases


def test_keyword_applies_to_all_matches_within_context_window(spark):
    # Synthetic data: fictional 555 numbers, and a routing number that merely passes the checksum.
    phone = "212-555-0100"
    placeholder = "<LOCAL_PHONE>"
    cases = {
        f"call {phone} or 212-555-0101": f"call {placeholder} or {placeholder}",
        f"😀 call {phone}, {phone}, {phone}, {phone}": f"😀 call {placeholder}, {placeholder}, {placeholder}, {phone}",
        f"call {phone}{',' * 23}{phone}": f"call {placeholder}{',' * 23}{placeholder}",
        f"call {phone}{',' * 24}{phone}": f"call {placeholder}{',' * 24}{phone}",
        f"{phone} or {phone} fax": f"{placeholder} or {placeholder} fax",
        f"{phone} and {phone} fax": f"{phone} and {placeholder} fax",
        "routing 123456781, 123456780": "routing 123456781, <ROUTING_NUMBER>",
        "invoice 123-45-6789, 123-45-6788": "invoice 123-45-6789, 123-45-6788",
    }
    masked = mask_personal_data(
        find_personal_data(make_documents_df(spark, enumerate(cases)))
    )
    assert [row.text for row in sorted(masked.collect())] == list(cases.values())


def test_masking_replaces_spans_and_merges_overlaps(spark):
    cases = {
        "😀 a@b.org, é 10.0.0.1!": "😀 <EMAIL>, é <IP>!",
        "a@b.c_d@e.f": "<EMAIL><EMAIL>",
        "to root@10.0.0.1.example now": "to <EMAIL> now",
        "nothing": "nothing",
        None: "",
    }
    masked = mask_personal_data(
        find_personal_data(make_documents_df(spark, enumerate(cases)))
    )
    assert [row.text for row in sorted(masked.collect())] == list(cases.values())
