"""Edge-case tests for column expressions and the clock."""

import sys
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, parse_json

from cursus.clock import Clock, timestamp_ntz_literal
from cursus.functions import domain, parsing, text
from cursus.model import AMOUNT_TYPE


def assert_function_results(spark, function, cases: dict, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_parses_integers_from_text(spark):
    valid = {
        " 4 ": 4,
        "+4": 4,
        "04": 4,
        "4.0": 4,
        "1_0": 10,
        "-0.00": 0,
        "\xa07\x1f": 7,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "4.",
        "4.5",
        "1e1",
        "",
        None,
        "_1",
        "1__0",
        "- 1",
        "\N{ARABIC-INDIC DIGIT FOUR}",
        str(2**63),
    ]
    assert_function_results(
        spark, parsing.to_integer, valid | {"0" * 50 + "9": 9} | dict.fromkeys(invalid)
    )


def test_parses_dates_from_text(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2025-01-05T00:00:00": date(2025, 1, 5),
        "0001-01-01": date.min,
    }
    malformed = [
        "2025-1-5",
        "2025-01",
        "2025",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T10:00:00",
        "86400",
    ]
    assert_function_results(
        spark,
        parsing.to_date,
        valid | dict.fromkeys([*malformed, "2025-02-29", "0000-01-01", None]),
    )


def test_parses_integers_from_json(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "1e1": 10,
        "1.5e10": 15 * 10**9,
        '" 1_2 "': 12,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        '"1e1"',
        "12.5",
        "1e-20",
        "1e30",
        "1e400",
        str(2**63),
        "true",
        "[1]",
        "null",
    ]
    assert_function_results(
        spark,
        lambda json: parsing.json_integer(parse_json(json)),
        valid | dict.fromkeys(invalid),
    )


def test_json_text_returns_null_for_non_strings(spark):
    cases = {
        '""': "",
        '" 12"': " 12",
        '"null"': "null",
        "12": None,
        "true": None,
        '["a"]': None,
        "null": None,
    }
    assert_function_results(
        spark, lambda json: parsing.json_text(parse_json(json)), cases
    )


def test_amounts_parse_exactly_and_round_half_away_from_zero(spark):
    rounded = {
        "2.675": "2.68",
        "-0.005": "-0.01",
        '"1.005"': "1.01",
        "1.005e2": "100.50",
        "0.00499999999999999999": "0",
    }
    cases = {json: Decimal(amount) for json, amount in rounded.items()} | dict.fromkeys(
        ['"1e2"', '"1,5"', "9999999999.995"]
    )
    assert_function_results(
        spark,
        lambda json: parsing.json_decimal_text(parse_json(json)).try_cast(AMOUNT_TYPE),
        cases,
    )


def test_blank_text_becomes_null(spark):
    all_whitespace = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    zero_width = "\N{ZERO WIDTH SPACE}"
    assert_function_results(
        spark,
        text.blank_to_null,
        {
            all_whitespace: None,
            "": None,
            "\t a  b\xa0\n": "a  b",
            zero_width: zero_width,
        },
    )


def test_tokenisation_preserves_combining_marks(spark):
    decomposed = "zoe\N{COMBINING ACUTE ACCENT}"
    assert_function_results(
        spark,
        text.distinct_lower_words,
        {f"ZOÉ, zoé2{decomposed} 👍 l'an": ["zoé", decomposed, "l", "an"], "": []},
    )


def test_formats_siret_from_id(spark):
    assert_function_results(
        spark,
        domain.siret,
        {7: "FR00000000007", -7: "FR-0000000007", 10**12: "FR1000000000000"},
        "bigint",
    )


def test_pseudonymises_emails(spark):
    # The email address is synthetic.
    assert_function_results(
        spark, domain.pseudonym, {"zoé@example.test": "aaab761312e4", None: None}
    )


def test_clock_handles_utc_offsets_and_leap_days():
    assert Clock.parse("2026-03-16T01:00:00+02:00").now == datetime(2026, 3, 15, 23)
    assert Clock.parse("2028-02-29").years_ago(5) == date(2023, 2, 28)


def test_timestamps_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamp = datetime(2026, 3, 16, 6, 0, 0, 123456)
    assert (
        spark.range(1).select(timestamp_ntz_literal(timestamp)).first()[0] == timestamp
    )
