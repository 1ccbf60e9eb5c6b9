import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from hashlib import sha256
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from pagepivot.llm.pseudonyms import pseudonymize, restore
from pagepivot.llm.queries import pseudonymized_documents
from tests.llm.support import spark_hash, table
from tests.support import get_executed_plan, read_table, to_records

INPUT_SCHEMA = "n int, text string"

# All PII in this file is synthetic test data.
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
    "Jane.Doe42@mail.example.com": "email",
    "jane.doe42@mail.example.com": "email",
}
NON_PII_TEXTS = [
    None,
    "",
    "4111111111111112 and x4111111111111111",
    "666-12-3456 123-00-4567 2023-02-29 31.04.2020",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 version 4.0 in 2024 @ noon",
]


def run_rewrite(spark, texts, key="key", rewrite=pseudonymize) -> list[dict]:
    docs = table(spark, INPUT_SCHEMA, enumerate(texts)).withColumn(
        "replacements", F.lit("mine")
    )
    records = sorted(to_records(rewrite(docs, key)), key=lambda row: row["n"])
    assert all(row["replacements"] == "mine" for row in records)
    return records


def extract_digits(text) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text) -> bool:
    weighted = (
        int(digit) * (1 + pos % 2)
        for pos, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    actual = run_rewrite(spark, [f"😀 {value}, ok" for value in PII_SAMPLES])
    assert [row["pii_kinds"] for row in actual] == [
        [kind] for kind in PII_SAMPLES.values()
    ]
    pseudonyms = {value: row["text"][2:-4] for value, row in zip(PII_SAMPLES, actual)}

    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    assert all(
        pseudonyms[value] != value
        and to_format_mask(pseudonyms[value]) == to_format_mask(value)
        for value in PII_SAMPLES
    )
    assert all(
        passes_luhn(pseudonyms[value])
        for value, kind in PII_SAMPLES.items()
        if kind == "card"
    )
    assert IPv4Address(pseudonyms["192.0.2.17"])
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jane.Doe42@mail.example.com"].lower()
        == pseudonyms["jane.doe42@mail.example.com"]
    )
    assert (
        datetime.strptime(pseudonyms["2024-02-29"], "%Y-%m-%d")
        == datetime.strptime(pseudonyms["29.02.2024"], "%d.%m.%Y")
        == datetime.strptime(pseudonyms["02/29/2024"], "%m/%d/%Y")
    )


def test_round_trips_with_same_key_and_leaves_non_pii_unchanged(spark):
    days = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(1_500)]
    texts = [
        *NON_PII_TEXTS,
        "; ".join(PII_SAMPLES),
        "; ".join(PII_SAMPLES),
        " ".join(["w" * 300_000, *days]),
    ]
    pseudonymized = [row["text"] for row in run_rewrite(spark, texts)]
    assert (
        pseudonymized[: len(NON_PII_TEXTS)] == NON_PII_TEXTS
        and pseudonymized[-3] == pseudonymized[-2] != texts[-2]
    )
    assert len(
        {date.fromisoformat(day) for day in pseudonymized[-1].split()[1:]}
    ) == len(days)
    assert [
        row["text"] for row in run_rewrite(spark, pseudonymized, rewrite=restore)
    ] == texts
    assert (
        run_rewrite(spark, texts[-2:-1], "another key")[0]["text"] != pseudonymized[-2]
    )


def test_pseudonym_is_independent_of_surrounding_text(spark):
    cases = [
        ("exp 2027 {}", "4111 1111 1111 1111"),
        ("exp 2022 {} 2027", "4242 4242 4242 4242"),
        ("no. 3001-{}", "4111-1111-1111-1111"),
        ("{} {}", "4242 4242 4242 4242", "5555 5555 5555 4444"),
        ("{} 24 hours", "+44 20 7946 0958"),
        ("{} 24 {} 7 days", "+33 1 23 45 67 89", "+45 32 12 34 56"),
        ("{}-{}", "10.1.2.3", "10.1.2.9"),
        ("{}/{}", "2024-01-05", "2024-02-29"),
        ("{}-{}", "25/12/1980", "01/02/1981"),
        ("{} {}", "10.0.0.1", "202-555-0143"),
        ("{}，请联系{}或{}", "张伟@example.com", "jane@example.com", "иван@пример.рф"),
    ]
    values = [value for _, *args in cases for value in args]
    texts = [template.format(*args) for template, *args in cases]
    pseudonymized = [row["text"] for row in run_rewrite(spark, values + texts)]
    pseudonyms = dict(zip(values, pseudonymized))
    assert all(
        pseudonym != value and len(pseudonym) == len(value)
        for value, pseudonym in pseudonyms.items()
    )
    assert pseudonymized[len(values) :] == [
        text.format(*map(pseudonyms.get, args)) for text, *args in cases
    ]
    assert [
        row["text"] for row in run_rewrite(spark, pseudonymized, rewrite=restore)
    ] == values + texts


def reference_feistel(kind, symbols, radices) -> list[int]:
    symbols = list(symbols)
    for round_index in range(10):
        message = [
            "key",
            kind,
            round_index,
            len(symbols),
            *symbols[1 - round_index % 2 :: 2],
        ]
        digest = sha256("|".join(map(str, message)).encode()).hexdigest()
        for pos in range(round_index % 2, len(symbols), 2):
            if radices[pos] > 1:
                symbols[pos] = (symbols[pos] + spark_hash(digest, pos)) % radices[pos]
    return symbols


def reference_card_pseudonym(groups) -> list[str]:
    radices = [1, 1, 10, 1, *[10, 10, 10, 1] * 3]
    masked_digits = map(int, "".join(f"{group[:3]}0" for group in groups))
    encrypted = "".join(map(str, reference_feistel("card", masked_digits, radices)))
    complements = [
        next(f"000{n}" for n in range(10) if passes_luhn(f"{g}000{n}")) for g in groups
    ]
    return [
        next(
            group
            for n in range(10)
            if passes_luhn((group := f"{encrypted[pos : pos + 3]}{n}") + complement)
        )
        for pos, complement in zip(range(0, 16, 4), complements)
    ]


def plain_date(day: date) -> date:
    first_day, n_days = (13, 19) if day.day > 12 else (1, 12)
    symbols = day.year - 1900, (day.day - first_day) * 12 + day.month - 1
    while True:
        year, day_month = symbols = reference_feistel(
            "date", symbols, [200, 12 * n_days]
        )
        with suppress(ValueError):
            return date(1900 + year, day_month % 12 + 1, day_month // 12 + first_day)


def test_overlapping_cards_and_dates_match_reference(spark):
    rng = random.Random(0)
    groups = [str(rng.randrange(3_000, 7_000)) for _ in range(3_000)]
    expected, pos = [], 0
    while pos < len(groups):
        window = groups[pos : pos + 4]
        is_card = len(window) == 4 and passes_luhn("".join(window))
        expected += reference_card_pseudonym(window) if is_card else window[:1]
        pos = len(expected)
    days = [date(1979, 12, 1) + timedelta(n) for n in range(400)]

    def format_dates(dates):
        return " ".join(
            f"{day:%d/%m/%Y}" if day.day > 12 else f"{day:%m/%d/%Y}" for day in dates
        )

    texts = [" ".join(groups), format_dates(days)]
    pseudonymized = [row["text"] for row in run_rewrite(spark, texts)]
    assert pseudonymized == [" ".join(expected), format_dates(map(plain_date, days))]
    assert [
        row["text"] for row in run_rewrite(spark, pseudonymized, rewrite=restore)
    ] == texts


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert run_rewrite(spark, []) == []
    with pytest.raises(ValueError):
        run_rewrite(spark, [], key="")


def test_replaces_pii_in_corpus(spark, corpus, caplog):
    texts = {row["doc_id"]: row["text"] for row in read_table(corpus, "documents")}
    result = pseudonymized_documents(spark, corpus)
    assert (
        "Python" not in get_executed_plan(result) and "anyone can undo" in caplog.text
    )
    pii_pattern = r"\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    for row in to_records(result):
        if (text := texts[row["doc_id"]]) is None:
            assert (row["text"], row["n_replaced"]) == (None, 0)
            continue
        cards = filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        values = [*re.findall(pii_pattern, text), *cards]
        assert row["n_replaced"] == len(values) and len(row["text"]) == len(text)
        assert not any(value in row["text"] for value in values)
        assert values or row["text"] == text
