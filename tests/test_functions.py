"""Parsing, normalisation and fingerprint rules on hand-made values, including the odd
ones (unpadded fields, leading spaces, fractional seconds, impossible dates)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starling.functions import hashing as H
from starling.functions.parsing import money_outcome, parse_money, parse_time, time_outcome, upper_trim


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_time_layouts_and_failures(spark):
    cases = {
        "2025-11-27 16:45:32": dt.datetime(2025, 11, 27, 16, 45, 32),
        "2025/11/27 16:45:32": dt.datetime(2025, 11, 27, 16, 45, 32),
        "27/11/2025 16:45:32": dt.datetime(2025, 11, 27, 16, 45, 32),
        "27-11-2025 16:45:32": dt.datetime(2025, 11, 27, 16, 45, 32),
        "2025-11-27": dt.datetime(2025, 11, 27),
        "2025/11/27": dt.datetime(2025, 11, 27),
        "05/03/2024": dt.datetime(2024, 3, 5),
        "05-03-2024": dt.datetime(2024, 3, 5),
        "5/3/2024": None,
        "31/02/2024": None,
        " 2025-01-01": None,
        "2025-01-01 10:00:00.123456": None,
        "2025-01-01T10:00:00": None,
        "01.02.2025": None,
        "": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("v", parse_time("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_time_outcome_names_the_layout(spark):
    rows = _one_col(spark, ["2025-01-02", "02-01-2025 10:00:00", "2025-1-2", None]).select(
        "v", time_outcome("v").alias("o")).collect()
    assert {r.v: r.o for r in rows} == {"2025-01-02": "yyyy-MM-dd", "02-01-2025 10:00:00": "dd-MM-yyyy HH:mm:ss",
                                        "2025-1-2": "unparsed", None: "null_input"}


def test_money_reads_either_decimal_mark_and_rounds_half_up(spark):
    cases = {"123.45": Decimal("123.45"), "123,45": Decimal("123.45"), "123.5": Decimal("123.50"),
             "2,345": Decimal("2.35"), "0.005": Decimal("0.01"), "1.234,56": None, "": None,
             "n/a": None, "-": None, None: None}
    rows = _one_col(spark, list(cases)).select("v", parse_money("v").alias("m"),
                                               money_outcome("v").alias("o")).collect()
    assert {r.v: r.m for r in rows} == cases
    outcomes = {r.v: r.o for r in rows}
    assert outcomes["123.45"] == "plain" and outcomes["123,45"] == "comma"
    assert outcomes["n/a"] == "unreadable" and outcomes[None] == "null_input"


def test_state_normalisation_keeps_accents(spark):
    rows = _one_col(spark, [" sp ", "São Paulo", "rj"]).select(upper_trim("v").alias("s")).collect()
    assert [r.s for r in rows] == ["SP", "SÃO PAULO", "RJ"]


def test_fingerprint_treats_null_as_empty_or_zero(spark):
    df = spark.createDataFrame([("a", None, None), ("a", "", Decimal("0.00"))], "t string, u string, d decimal(18,2)")
    hashes = df.select(H.row_hash(H.text_part("t"), H.text_part("u"), H.decimal_part("d")).alias("h")).collect()
    assert hashes[0].h == hashes[1].h


def test_fingerprint_text_matches_known_digest(spark):
    df = spark.createDataFrame([("C1", dt.date(2024, 3, 5), "SHIPPED", Decimal("100.50"))],
                               "c string, d date, s string, a decimal(18,2)")
    h = df.select(H.row_hash(H.text_part("c"), H.date_part("d"), H.text_part("s"),
                             H.decimal_part("a")).alias("h")).first().h
    assert h == "ed321078edcdde7e78bb850a74fe3295e41a4a730fba3c8812358193f87331a5"
    assert df.select(F.concat_ws("||", H.text_part("c"), H.date_part("d"), H.text_part("s"),
                                 H.decimal_part("a"))).first()[0] == "C1||2024-03-05||SHIPPED||100.50"
