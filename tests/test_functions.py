"""Tests for column expressions against manually computed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import amounts, dates, parsing, text
from tests.support import rows, utc


@pytest.fixture
def value_of(spark):
    return lambda column: rows(spark.range(1).select(column.alias("value")))[0][0]


def decimal_literal(value):
    return F.lit(Decimal(value))


@pytest.mark.parametrize(
    "moment, day, quarter",
    [
        ("2026-03-31 23:59:59.999999", date(2026, 3, 31), date(2026, 1, 1)),
        ("2026-04-01 00:00", date(2026, 4, 1), date(2026, 4, 1)),
        ("1969-12-31 23:59:59.5", date(1969, 12, 31), date(1969, 10, 1)),
    ],
)
def test_dates_and_quarters_use_utc(value_of, moment, day, quarter):
    timestamp = F.lit(utc(moment))
    assert value_of(dates.utc_date(timestamp)) == day
    assert value_of(dates.quarter_start(timestamp)) == quarter
    assert value_of(dates.is_in_quarter(timestamp, F.lit(quarter)))
    assert not value_of(dates.is_in_quarter(timestamp, F.date_sub(F.lit(quarter), 1)))


@pytest.mark.parametrize(
    "bad", [None, "", "2025-Q5", "2026-02-30", 2026, datetime(2026, 1, 1)]
)
def test_parse_date_rejects_invalid_input(bad):
    with pytest.raises(ValueError):
        dates.parse_date(bad)


@pytest.mark.parametrize(
    "amount, decimals, shown",
    [
        ("2.125", 2, "2.13"),
        ("1234.5", 2, "1,234.50"),
        ("12344.5", 0, "12,345"),
        ("-12344.5", 0, "-12,345"),
        ("-0.4", 0, "0"),
    ],
)
def test_format_with_thousands_rounds_half_away_from_zero(
    value_of, amount, decimals, shown
):
    assert (
        value_of(amounts.format_with_thousands(decimal_literal(amount), decimals))
        == shown
    )


def test_to_cents_matches_decimal_cast_rounding(spark):
    thousandths = F.xxhash64("id") % F.pow(10, F.col("id") % 17 + 1).cast("bigint")
    prices_df = spark.range(200_000).select((thousandths / 1000).alias("price"))
    expected = F.col("price").cast(amounts.MONEY)
    assert prices_df.filter(
        amounts.from_cents(amounts.to_cents("price")) != expected
    ).isEmpty()


@pytest.mark.parametrize(
    "part, whole, shown",
    [
        ("1", "800", "0.1250 %"),
        ("12345", "10000000", "0.1235 %"),
        ("-12345", "10000000", "-0.1235 %"),
        ("1234499.99", "1000000000", "0.1234 %"),
        ("25", "2", "1250.0000 %"),
        ("1", "0", None),
    ],
)
def test_format_percent_avoids_double_rounding(value_of, part, whole, shown):
    operands = [decimal_literal(value).cast("decimal(38,2)") for value in (part, whole)]
    assert value_of(amounts.format_percent(*operands)) == shown


@pytest.mark.parametrize(
    "size, shown",
    [(0, "0 bytes"), (8192, "8192 bytes"), (10240, "10 kB"), (3 << 32, "12 GB")],
)
def test_format_size(value_of, size, shown):
    assert value_of(amounts.format_size(F.lit(size))) == shown


@pytest.mark.parametrize(
    "written, read",
    [(" +7 ", "7"), ("0.0005", "0.001"), ("999.9994", "999.999"), ("999.9995", None)]
    + [(malformed, None) for malformed in ("1e2", ".5", "5.", "1,5", "5\n", "")],
)
def test_parse_decimal(value_of, written, read):
    value = value_of(parsing.parse_decimal(F.lit(written), "decimal(6,3)"))
    assert value == (read and Decimal(read))


@pytest.mark.parametrize(
    "written, read",
    [
        ("2026-03-01 10:00:00", "2026-03-01 10:00"),
        (" 2026-03-01 10:00:00+04 ", "2026-03-01 06:00"),
        ("2026-03-01 10:00:00-00:30", "2026-03-01 10:30"),
        ("2026-02-30 10:00:00", None),
        ("2026-03-01 24:00:00", None),
        ("2026-03-01", None),
        ("now", None),
    ],
)
def test_parse_timestamp(value_of, written, read):
    assert value_of(parsing.parse_timestamp(F.lit(written))) == (read and utc(read))


def test_search_terms_are_unicode_tokens_sorted_by_code_point(value_of):
    terms = text.extract_search_terms(F.lit("The Über-zoo, the ZOO_2 ½ café"), ["the"])
    assert value_of(terms) == ("2", "café", "zoo", "über")
