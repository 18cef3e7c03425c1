"""Landing strings are parsed consistently regardless of the session's ANSI and date-parser settings."""

import math
import random
import re
from datetime import date

import pytest

from tests.support import assert_matches_sql, assert_same_rows, column
from tillstar.functions.parsing import PARSERS
from tillstar.operators.cleansing import type_sales
from tillstar.plans.crosscheck import TYPED_SALES
from tillstar.plans.landing import type_raw_sales
from tillstar.quality.landing import ACCEPTED_TABLE, quarantine_bad_sales
from tillstar.sources.stores import read_table

VALID_INPUTS = {
    "int": {
        "+7": 7,
        "00012": 12,
        "12.7": 12,
        "-12.7": -12,
        "5.": 5,
        ".5": 0,
        ".": 0,
        "\t8 ": 8,
        "9\x00": 9,
    },
    "double": {
        "1.5d": 1.5,
        " 2F\n": 2.0,
        "1e400": math.inf,
        "-INF": -math.inf,
        "nan": math.nan,
        "-.5e1": -5.0,
    },
    "date": {
        "5/4/2024": date(2024, 5, 4),
        "02/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    },
}
INVALID_INPUTS = {
    "int": [
        None,
        "",
        "-",
        "1e3",
        "1_000",
        "2147483648",
        "1 2",
        "1.2.3",
        "7\x7f",
        "7\N{NO-BREAK SPACE}",
    ],
    "double": [None, "", "$1.50", "1,5", "1,234.5", "e3", "1.5dd"],
    "date": [
        None,
        "",
        "5/4/24",
        "2024-05-14",
        "2/30/2024",
        "13/1/2024",
        " 5/4/2024",
        "5/4/2024 10:00",
        "5/4/2024\n",
    ],
}
MODES = {
    "ansi": {"spark.sql.ansi.enabled": "true"},
    "lenient": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    },
}


def parse_all(spark, kind, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", PARSERS[kind]("text")
    )


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("kind", PARSERS)
def test_unparseable_input_returns_null(spark, configure, kind, mode):
    configure(MODES[mode])
    expected = VALID_INPUTS[kind] | dict.fromkeys(INVALID_INPUTS[kind])
    assert_same_rows(parse_all(spark, kind, expected), list(expected.items()))


def test_int_parser_matches_reference_on_random_input(spark):
    def parse_int_reference(text):
        match = re.fullmatch(
            r"([+-]?)([0-9]*)(\.[0-9]*)?", text.strip("".join(map(chr, range(33))))
        )
        number = (
            int(f"{match[1]}0{match[2]}") if match and (match[2] or match[3]) else None
        )
        return number if number is not None and -(2**31) <= number < 2**31 else None

    rng = random.Random(1)
    tokens = [
        *"0179+-. \t\x1f\x7f\x85e,",
        "214748364",
        "8",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(20_000)}
    assert_same_rows(
        parse_all(spark, "int", texts),
        [(text, parse_int_reference(text)) for text in texts],
    )


def test_type_casting_preserves_all_rows_with_unique_ids(on_all_tables):
    def check(spark, tables):
        sales = type_raw_sales(spark, tables)
        assert_matches_sql(sales.drop("raw_row_id"), tables, TYPED_SALES)
        ids = column(sales, "raw_row_id")
        assert len(set(ids)) == len(ids)

    on_all_tables(check)


def test_every_row_is_quarantined_or_cast_and_accepted(spark, awkward, tmp_path):
    quarantined = quarantine_bad_sales(spark, awkward, tmp_path)
    combined = read_table(spark, tmp_path, ACCEPTED_TABLE).unionByName(
        type_sales(quarantined)
    )
    assert_matches_sql(combined.drop("raw_row_id"), awkward, TYPED_SALES)
