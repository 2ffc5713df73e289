"""Tests for column functions, with numeric results checked against Python's Decimal. All inputs are synthetic."""

import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from ledgerstar.functions.conversions import as_amount, as_integer, as_number, as_time
from ledgerstar.functions.documents import (
    delivery_note_in,
    is_purchase_category,
    shipping_code,
)
from ledgerstar.functions.money import multiply_add, percent
from ledgerstar.functions.text import is_missing, squeezed, trimmed
from ledgerstar.sources.literals import create_literal_df
from tests.awkward import MISSING_VALUES, NBSP, NUMBERS
from tests.support import settings

SIX_PLACES = Decimal("0.000001")


def evaluate(spark, column_fn, texts) -> dict:
    df = create_literal_df(spark, [(text,) for text in texts], "`odd name.` string")
    return dict(df.select("`odd name.`", column_fn("odd name.")).collect())


def parse_exact_decimal(text: str | None) -> Decimal | None:
    is_number = text and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return Decimal(text.strip()) if is_number else None


def generate_number_strings() -> list[str | None]:
    rng = random.Random(7)
    edge_cases = [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.0",
        "-9223372036854775809",
        "9.2e18",
        "1." + "0" * 50 + "1",
        "1" + "0" * 60 + "e-59",
        "0" * 50 + "12",
        "0e999999999999",
        "1e-50000000",
        "1e50000000",
        "0.99999999999999999999",
        "99999999999999.9999994",
        "99999999999999.9999995",
        "9999999999999.9999999",
        "0.00000049999999999999999999",
        "15e-1",
        "150e-1",
        ".",
        "e5",
        "1e",
        "--1",
        "0x10",
        "1_0",
        "12\n",
        "1 2",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    random_strings = [
        "".join(rng.choices("000123459.eE+- ", k=rng.randint(1, 8)))
        for _ in range(2000)
    ]
    return [*NUMBERS, *MISSING_VALUES, *edge_cases, *random_strings]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_matches_exact_arithmetic(spark, ansi):
    texts = generate_number_strings()
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        numbers, integers, amounts = (
            evaluate(spark, parser, texts)
            for parser in (as_number, as_integer, as_amount)
        )
    with localcontext() as context:
        context.prec = 400
        for text in texts:
            value = parse_exact_decimal(text)
            if value is None or math.isinf(float(value)):
                assert (numbers[text], integers[text], amounts[text]) == (
                    None,
                    None,
                    None,
                ), text
                continue
            is_int64 = -(2**63) <= value < 2**63 and value == value.to_integral_value()
            amount = value.quantize(SIX_PLACES, ROUND_HALF_UP)
            assert numbers[text] == float(value), text
            assert integers[text] == (value if is_int64 else None), text
            assert amounts[text] == (amount if abs(amount) < 10**14 else None), text


def test_timestamp_parsing_accepts_only_the_two_supported_formats(spark):
    expected = {
        "2023-05-04": datetime(2023, 5, 4),
        f"{NBSP}04/05/2023 ": datetime(2023, 5, 4),
        "26/03/2023 02:30:00": datetime(2023, 3, 26, 2, 30),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "0000-01-01",
                "01/01/0000",
                "31/02/2023",
                "2023-5-4",
                "2023-05",
                "2023-05-04T10:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-05-04 24:00:00",
                "2023-05-04 10:00:60",
                "2023-05-04 10:00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, as_time, expected) == expected


def test_only_blanks_and_exact_null_markers_are_missing(spark):
    values = ["0", " NA", "NaN", "null", "NA\n", "N", " x", "\N{ZERO WIDTH SPACE}", "é"]
    assert evaluate(spark, is_missing, MISSING_VALUES + values) == {
        text: text in MISSING_VALUES for text in MISSING_VALUES + values
    }


def test_all_unicode_whitespace_is_trimmed_and_collapsed(spark):
    spaces = "".join(
        c for c in map(chr, range(0x3100)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    text = f"{spaces}a{spaces}é{spaces}"
    assert evaluate(spark, trimmed, [text]) == {text: f"a{spaces}é"}
    assert evaluate(spark, squeezed, [text]) == {text: "a é"}
    assert all(evaluate(spark, is_missing, spaces).values())


def test_extracts_delivery_note_number_anywhere_in_description(spark):
    expected = {
        "LIVREES PAR BL N° 77": "77",
        "livree par bl123": "123",
        f"DELIVREE{NBSP}PAR\nBL n 007, LIVREES PAR BL 8": "007",
        "x " * 20_000 + "LIVREE PAR BL 5": "5",
        **dict.fromkeys(
            ["LIVRÉES PAR BL 7", "LIVREES PAR BL No 7", "LIVREES PAR BL", None]
        ),
    }
    assert evaluate(spark, delivery_note_in, expected) == expected


def test_purchase_category_requires_whole_word_prefix(spark):
    expected = {
        **dict.fromkeys(["Achats France", "achats", "ACHATS-UE"], True),
        **dict.fromkeys(
            [
                "Achatsx",
                "Achatsé",
                "Achats_UE",
                "Achats2",
                " Achats",
                "Achat",
                "Retours achats",
            ],
            False,
        ),
    }
    assert evaluate(spark, is_purchase_category, expected) == expected


def test_shipping_codes_are_uppercased_and_truncated(spark):
    expected = {
        "Fret  aérien ": "FRET__AÉRIEN_",
        "Transporteur affrété régional": "TRANSPORTEUR_AFFRÉTÉ",
    }
    assert evaluate(spark, shipping_code, expected) == expected


def test_multiply_add_is_exact_to_six_decimal_places(spark):
    rng = random.Random(3)
    max_amount = "99999999999999.999999"
    operands = [
        Decimal(text)
        for text in (
            "0",
            "0.5",
            "0.000001",
            "0.499999",
            "0.500001",
            "1.5",
            "0.000003",
            max_amount,
        )
    ]
    operands += [-value for value in operands] + [
        rng.randrange(-(10**12), 10**12) * SIX_PLACES for _ in range(10)
    ]
    cases = [tuple(rng.choices(operands, k=3)) for _ in range(3000)]
    df = create_literal_df(
        spark, cases, "a decimal(20,6), b decimal(20,6), c decimal(20,6)"
    )
    with localcontext() as context:
        context.prec = 60
        for a, b, c, result in df.select(
            "*", multiply_add(col("a"), col("b"), col("c"))
        ).collect():
            assert result == (a * b + c).quantize(SIX_PLACES, ROUND_HALF_UP), (a, b, c)


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    df = create_literal_df(
        spark, [(201, 20_000), (2, 3), (0, 0)], "part bigint, whole bigint"
    )
    assert [
        pct for (pct,) in df.select(percent(col("part"), col("whole"))).collect()
    ] == [1.01, 66.67, 0.0]
