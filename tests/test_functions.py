"""Test column expressions for exact arithmetic, timestamps, CSV parsing and SQL normalization."""

import csv
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

from holdfast.functions import clock, csv_fields, exact, text
from holdfast.sources.tables import small_table


def evaluate(spark, column, values, data_type="string"):
    df = small_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def random_texts(tokens, count):
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(count)]


@pytest.mark.parametrize(
    ("factor", "divisor"), [(1, 2), (10_000, 16_000), (10_000, -7000)]
)
def test_scaling_rounds_half_away_from_zero_without_64_bit_overflow(
    spark, factor, divisor
):
    values = [*range(-20, 21), 10**17 + 1, -(10**17) - 1]
    expected = [
        int((Decimal(v) * factor / divisor).quantize(1, ROUND_HALF_UP)) for v in values
    ]
    scaled = exact.scale_rounded(col("x"), factor, divisor)
    assert evaluate(spark, scaled, values, "bigint") == expected


def test_hundredths_converts_doubles_to_exact_cents(spark):
    amounts = [0.29, 1.15, -8.2, 22580.059999999998, None]
    expected = [29, 115, -820, 2258006, None]
    assert evaluate(spark, exact.hundredths("x"), amounts, "double") == expected


def test_timestamp_arithmetic_ignores_time_zone_and_handles_pre_epoch_values(strained):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    conversions = struct(
        clock.from_micros(clock.to_micros("x")),
        clock.hour_start(clock.hour_index("x")),
        clock.format_month_index(clock.month_index("x")),
    )
    assert evaluate(strained, conversions, timestamps, "timestamp_ntz") == [
        (timestamps[0], datetime(2025, 3, 9, 2), "2025-03"),
        (timestamps[1], datetime(1969, 12, 31, 23), "1969-12"),
    ]


def test_split_fields_matches_csv_reader_but_rejects_malformed_quotes(spark):
    lines = random_texts(['"', '""', ",", ",", "a", " ", "\\", "é", "\U0001f600"], 3000)
    valid_line_pattern = re.compile(r'(("([^"]|"")*"|[^,"]*),)+')
    expected = [
        (
            (next(csv.reader([line])) or [""])
            if valid_line_pattern.fullmatch(line + ",")
            else None
        )
        for line in lines
    ]
    assert evaluate(spark, csv_fields.split_fields("x"), lines) == expected


def test_split_fields_handles_million_character_field(spark):
    field = 'a"' * 500_000
    line = '"' + field.replace('"', '""') + '",b'
    assert evaluate(spark, csv_fields.split_fields("x"), [line]) == [[field, "b"]]


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            IntegerType(),
            {"-0": 0, "0" * 30 + "7": 7},
            ["2147483648", "+1", " 1", "1.0", "٣", ""],
        ),
        (LongType(), {str(-(2**63)): -(2**63)}, [str(2**63), "1\n", "-"]),
        (
            DoubleType(),
            {"-1.50": -1.5, "3": 3.0},
            ["1e3", ".5", "5.", "NaN", "9" * 400],
        ),
        (
            TimestampNTZType(),
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            [
                "2025-02-29 00:00:00",
                "2025-01-05 24:00:00",
                "2025-1-5 10:00:00",
                "2025-01-05",
            ],
        ),
    ],
)
def test_parse_field_enforces_strict_formats(spark, data_type, valid, invalid):
    parsed = evaluate(
        spark, csv_fields.parse_field(col("x"), data_type), [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def shape_by_scanning(statement: str) -> str:
    token_pattern = r"(?s)'(?:[^']|'')*+'?|--[^\n]*|/\*.*?(?:\*/|\Z)|(?<![A-Za-z0-9_])[0-9]+(?:\.[0-9]+)?"
    masked = re.sub(
        token_pattern, lambda match: " " if match[0][0] in "-/" else "?", statement
    )
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), masked)
    return re.sub(
        r"\( *\?( *, *\?)* *\)", "(?)", re.sub(r"[ \t\r\n]+", " ", lowered).strip(" ")
    )


def test_statement_normalization_matches_left_to_right_reference_scan(spark):
    tokens = [*"'''--/**/()(),,  \n\r\t12._aZÄ?", "/*", "*/", "--"]
    statements = [*random_texts(tokens, 6000), "IN (" + "'a''b' /**/, " * 50_000 + "1)"]
    normalized_df = (
        small_table(spark, [(statement,) for statement in statements], "x string")
        .select(text.mask_statement("x").alias("masked"))
        .select(text.normalize_statement("masked"))
    )
    assert [row[0] for row in normalized_df.collect()] == list(
        map(shape_by_scanning, statements)
    )


def test_folder_names_are_sanitized_and_unique_for_similar_labels(spark):
    labels = ["Peru", "peru", "a/b", "a b", "..", "", "x" * 1000, "x" * 1001]
    names = evaluate(spark, text.safe_folder_name("x"), labels)
    assert all(re.fullmatch(r"[\w-]{1,60}", name) for name in names)
    assert len({name.lower() for name in names}) == len(labels)
