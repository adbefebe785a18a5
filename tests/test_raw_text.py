"""Test null markers, whitespace stripping and field parsers. The invalid values are synthetic."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from io import StringIO

import pandas as pd
import pytest

from shopledger.functions import raw_text
from shopledger.sources.literals import create_literal_df
from tests.support import settings

NO_BREAK = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(spark, request):
    def parse_all(parser, texts):
        df = create_literal_df(spark, "text string", [[text] for text in texts])
        return dict(df.select("text", parser("text")).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield parse_all


def test_only_exact_null_markers_become_null(read):
    expected = dict.fromkeys([*raw_text.NULL_MARKERS, None])
    expected |= {text: text for text in [" NA", "Null", "none", " ", "0"]}
    assert read(raw_text.raw_field, expected) == expected


def test_null_markers_match_pandas_defaults():
    text = "".join(f"{marker},x\n" for marker in set(raw_text.NULL_MARKERS))
    assert pd.read_csv(StringIO(text), header=None)[0].isna().tolist() == 19 * [True]


def test_strips_only_leading_and_trailing_unicode_whitespace(read):
    expected = {
        f"\t{NO_BREAK}são  paulo\N{IDEOGRAPHIC SPACE}\x1f\r\n": "são  paulo",
        " NA ": "NA",
        " \t": "",
        f"{ZERO_WIDTH}a\x00": f"{ZERO_WIDTH}a\x00",
        "a" + " " * 100_000 + "b ": "a" + " " * 100_000 + "b",
    }
    assert read(raw_text.stripped_field, expected) == expected


def test_parses_timestamps(read):
    expected = {
        "2017-01-02": datetime(2017, 1, 2),
        f"{NO_BREAK}2016-02-29T23:59:59\n": datetime(2016, 2, 29, 23, 59, 59),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    invalid = [
        "2017",
        "2017-1-2",
        "2017-02-29",
        "2017-13-01",
        "0000-01-01",
        "07/11/2016",
        "now",
    ]
    times = [
        "24:00:00",
        "10:60:00",
        "23:59:60",
        "10:00",
        "10:00:00.5",
        "10:00:00Z",
        " 10:00:00",
    ]
    expected |= dict.fromkeys(
        [*invalid, *(f"2017-01-02 {time}" for time in times), None]
    )
    assert read(raw_text.timestamp_field, expected) == expected


def test_parses_integers(read):
    expected = {" 7 ": 7, "+3": 3, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    expected |= dict.fromkeys(
        ["2147483648", "1.0", "1b", "1e2", "\N{ARABIC-INDIC DIGIT ONE}", "-"]
    )
    assert read(raw_text.integer_field, expected) == expected


def test_parses_prices(read):
    valid = {
        " 1.5 ": "1.50",
        "1e2": "100",
        "2.005": "2.01",
        "-2.005": "-2.01",
        "0.004": "0",
        "5e-3": "0.01",
        "1E+00000002": "100",
        "2.00" + "4" + "9" * 60: "2.00",
        "9999999999999999.994": "9999999999999999.99",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "1,5",
        "$3",
        "inf",
        "NaN",
        "1d",
        "0x10",
        ".",
        "1e",
        "1 5",
        "1e999999999",
        None,
    ]
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    expected |= dict.fromkeys([*invalid, "9999999999999999.995"])
    assert read(raw_text.price_field, expected) == expected


def test_random_prices_match_python_decimal(read):
    def parse_price(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip()):
            return None
        if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(7)
    texts = {
        "".join(rng.choices("0014559.e-+ ", k=rng.randint(1, 9))) for _ in range(5_000)
    }
    assert read(raw_text.price_field, texts) == {
        text: parse_price(text) for text in texts
    }
