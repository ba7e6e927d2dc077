"""Tests PII detection against reference regexes, and redaction. All addresses and numbers are synthetic test data."""

import base64
import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql.functions import lit, regexp_count

from backlot.llm.jobs import personal_data
from backlot.llm.pii import detect_pii, redact_pii
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import (
    collect_multiset,
    get_physical_plan,
    collect_records,
    collect_rows,
    get_sample_folder,
    stored,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_on_sample_and_fuzzed_texts(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..@@+- ()_\n😀é0",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+44 20 7946",
        "000000000000",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.2.3",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ]
    texts += [row["text"] for row in stored(sample, "documents")]
    documents(spark, [*enumerate(texts), (7, texts[7])]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = personal_data(spark, str(tmp_path))
    records = collect_records(result_df)
    assert len(records) == len(texts) + 1
    for row in records:
        expected_spans = reference_spans(texts[row["doc_id"]])
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_PII_RULES
        ] == expected_spans
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PII_RULES}
        ) == Counter(s.split(":")[0] for s in expected_spans)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_detects_additional_pii_types_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE88370400440532013000": [],
        "My SSN is 123-45-6789.": [("social_security", 0.65)],
        "part 123-45-6789": [],
        "ssn 666-45-6789": [],
        "social insurance 046 454 286": [("social_insurance", 0.65)],
        "social insurance 046 454 287": [],
        "(212) 555-0142 is my phone": [("local_phone", 0.65)],
        "phone order 212-555-0142": [],
        "a saxophone 212-555-0142": [],
        f"call{' ' * 60}212-555-0142": [],
        "call +1 212-555-0142": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    result_df = detect_pii(
        documents(spark, enumerate(cases)).withColumn("spans", lit("mine"))
    )
    assert {
        row.text: [(span.kind, span.score) for span in row.spans]
        for row in result_df.collect()
    } == cases


def test_redacts_secrets_but_not_checksums_or_placeholders(spark):
    # All keys and passwords are synthetic test data, not real credentials.
    hex_secret = random.Random(0).randbytes(20).hex()
    base64_secret = base64.b64encode(random.Random(1).randbytes(46)).decode()
    pem_template = "\n".join(["-----BEGIN %s-----", base64_secret, "-----END %s-----"])
    non_secrets = [
        f"commit {hex_secret}",
        "the key to internationalisation-in-2024",
        f"token: {'0' * 39}a",
        "AKIA" + "X" * 16,
    ]
    non_secrets += [
        "password = read_password()",
        'password = "${PASSWORD}"',
        "if password == given",
        "a = b",
    ]
    cases = {
        **{
            text: text for text in [*non_secrets, pem_template % (("CERTIFICATE",) * 2)]
        },
        f'token = "{hex_secret}" and so on': 'token = "[SECRET]" and so on',
        f'ORDER TOKEN = "{hex_secret.upper()}"!!': 'ORDER TOKEN = "[SECRET]"!!',
        f"apiKey: {base64_secret}": "apiKey: [SECRET]",
        f"use AKIA{hex_secret[:16].upper()}, or ghp_{hex_secret[:36]}.": "use [ACCESS_KEY], or [ACCESS_KEY].",
        f"?id=eyJhbGc.eyJzdWI.{hex_secret}&x": "?id=[ACCESS_KEY]&x",
        pem_template % (("RSA PRIVATE KEY",) * 2): "[PRIVATE_KEY]",
        "DB_PASSWORD = 'tulip7!' or ?user=a&pwd=tulip&b=1": "DB_PASSWORD = '[PASSWORD]' or ?user=a&pwd=[PASSWORD]&b=1",
        "secret " + hex_secret * 20_000: "secret [SECRET]",
    }
    result_df = redact_pii(documents(spark, enumerate(cases)))
    assert dict(collect_rows(result_df.select("doc_id", "text"))) == dict(
        enumerate(cases.values())
    )


def test_redacts_all_secret_tokens_in_sample_without_false_positives(spark):
    input_df = spark.read.parquet(f"{get_sample_folder('sf0.1')}/documents.parquet")
    token_count = regexp_count("text", lit("(?i)token = .[0-9a-f]{40}"))
    tag_count = regexp_count("text", lit(r"\[(SECRET|\w+_KEY|PASSWORD)]"))
    counts = collect_multiset(
        redact_pii(input_df.withColumn("planted", token_count)).select(
            "planted", tag_count, token_count
        )
    )
    assert len(counts) > 1 and all(
        injected == redacted and not remaining
        for injected, redacted, remaining in counts
    )


def test_redaction_handles_overlaps_and_long_texts_and_preserves_non_pii(spark):
    cases = {
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "a" * 500_000 + "@",
                "1 " * 300_000,
                "+1" + "(" * 300_000,
            ]
        },
        "\ufeff😀 a@b.co,\ufeff 10.0.0.1": "\ufeff😀 [EMAIL],\ufeff [IP]",
        "x +4222 222 222 222 y": "x [PHONE] y",
        "1.2.3.4_5.6.7.8@b.co!": "[EMAIL]!",
        "x@y" + ".z" * 200_000: "[EMAIL]",
        "é a@b.co " * 40_000: "é [EMAIL] " * 40_000,
    }
    input_df = documents(spark, enumerate(cases))
    result_df = redact_pii(input_df)
    assert result_df.columns == input_df.columns
    assert dict(collect_rows(result_df.select("doc_id", "text"))) == dict(
        enumerate(cases.values())
    )


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).isEmpty()
