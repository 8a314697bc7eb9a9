import hashlib
import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from sensorlake.llm.pseudonyms import permute, pseudonymize
from sensorlake.llm.queries import read_table
from tests.llm.support import (
    documents,
    read_document_texts,
    get_executed_plan,
    text,
    with_conflicting_columns,
)

# The key and all PII in this file are synthetic test data or published sample numbers.
SECRET_KEY = "made-up key"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "DE89370400440532013000": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "ssn",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "198.51.100.7": "ipv4",
    "+1 (202) 555-0142": "phone",
    "202-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "Zoé.doe+9@mail.example.com": "email",
    "zoé.doe+9@mail.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "1983-02-29",
    "31.04.2020",
    "1850-01-01",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "in 2024",
]
INVALID_IDENTIFIERS += [
    "DE88370400440532013000",
    "3.1415926535897932",
    "a4111111111111111b",
    "12345678901234567890",
    "me@home",
]


def luhn_remainder(value: str) -> int:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


@pytest.fixture(scope="module")
def rewritten(spark):
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    return dict(
        zip(values, pseudonymize(documents(spark, values), SECRET_KEY).collect())
    )


def test_replaces_only_valid_identifiers_and_preserves_format(rewritten):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym = rewritten[value].text
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and rewritten[value].pseudonyms == [(kind, pseudonym)]
        )
    assert [
        (rewritten[value].text, rewritten[value].pseudonyms)
        for value in INVALID_IDENTIFIERS
    ] == [(v, []) for v in INVALID_IDENTIFIERS]


def test_pseudonyms_preserve_identifier_validity(rewritten):
    for value, kind in VALID_IDENTIFIERS.items():
        pseudonym = rewritten[value].text
        if kind in ("card", "account"):
            assert luhn_remainder(pseudonym) == luhn_remainder(value)
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    ipaddress.IPv4Address(rewritten["198.51.100.7"].text)


def test_pseudonyms_are_consistent_across_formats(rewritten):
    pseudonyms = {value: row.text for value, row in rewritten.items()}
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0142"]) == "1" + pseudonyms[
        "202-555-0142"
    ].replace("-", "")
    assert (
        pseudonyms["Zoé.doe+9@mail.example.com"].lower()
        == pseudonyms["zoé.doe+9@mail.example.com"]
    )
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[value], date_format)
                for value, date_format in date_formats.items()
            }
        )
        == 1
    )


def test_feistel_permutation_is_invertible_with_the_key(spark):
    symbols = (
        "array("
        + ", ".join(
            f"named_struct('digit', int(id % {n}), 'radix', {n})" for n in (7, 10, 13)
        )
        + ")"
    )
    rows = (
        spark.range(910)
        .select("id", permute(expr(symbols), SECRET_KEY, lit("tweak")))
        .collect()
    )
    for number, digits in rows:
        for round_index in reversed(range(10)):
            message = f"{SECRET_KEY}|tweak|{round_index}|[7, 10, 13]|{digits[1 - round_index % 2 :: 2]}"
            for position in range(round_index % 2, 3, 2):
                shift = int(
                    hashlib.sha256(f"{message}|{position}".encode()).hexdigest()[:14],
                    16,
                )
                digits[position] = (digits[position] - shift) % (7, 10, 13)[position]
        assert digits == [number % 7, number % 10, number % 13]


def test_handles_edge_case_rows_with_different_key_and_selected_pii_types(
    spark, rewritten
):
    long_text = f"198.51.100.7, {text(1, 100_000)} 1984-02-29 (198.51.100.7)."
    docs = documents(spark, [(1, None), (2, ""), (None, long_text), (None, long_text)])
    result = pseudonymize(
        with_conflicting_columns(docs, "pseudonyms", "value", "kind", "x.y"),
        "another made-up key",
        ["ipv4"],
    )
    rows = result.collect()
    pseudonym = rows[2].pseudonyms[0].value
    assert pseudonym not in ("198.51.100.7", rewritten["198.51.100.7"].text)
    assert [row.text for row in rows] == [
        None,
        "",
        *[long_text.replace("198.51.100.7", pseudonym)] * 2,
    ]
    assert [(len(row.pseudonyms), row.value) for row in rows] == [
        (n, "clash") for n in (0, 0, 2, 2)
    ]
    assert not re.search(
        "Exchange|EvalPython|InArrow|InPandas", get_executed_plan(result)
    )
    assert pseudonymize(docs.limit(0), SECRET_KEY, ["ssn"]).collect() == []


def test_replaces_all_pii_in_sample_documents(spark, data_dir):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    texts = read_document_texts(spark, data_dir)
    rows = pseudonymize(read_table(spark, data_dir, "documents"), SECRET_KEY).collect()
    assert any(row.pseudonyms for row in rows)
    for row in rows:
        assert not any(
            value in row.text for value in pii_pattern.findall(texts[row.doc_id])
        )
        assert len(row.text) == len(texts[row.doc_id]) and (
            row.text != texts[row.doc_id]
        ) == bool(row.pseudonyms)
