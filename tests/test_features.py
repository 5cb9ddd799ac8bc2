"""Tests for parsing, capping and feature derivation against hand-computed values."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from offerscore.functions.features import DERIVED_FEATURES, MODEL_INPUTS
from offerscore.functions.parsing import clean_category, parse_date, parse_number
from offerscore.operators.columns import MissingColumnsError
from offerscore.operators.features import build_features, derive_features
from offerscore.schema import REQUIRED_COLS
from tests.support import assert_same_rows, collect_by_key, physical_plan, table

CASES = [
    ({"annual_income": 17_999}, {"annual_income": 18_000}),
    ({"annual_income": 250_001}, {"annual_income": 250_000}),
    (
        {"annual_income": nan, "monthly_spend": nan},
        {"annual_income": 250_000, "monthly_spend": 20_000},
    ),
    (
        {"monthly_spend": -inf, "avg_monthly_balance": inf},
        {"monthly_spend": 100, "avg_monthly_balance": 100_000},
    ),
    ({"avg_monthly_balance": -5}, {"avg_monthly_balance": -5, "log_avg_balance": None}),
    (
        {"avg_monthly_balance": -1, "web_visits_30d": 0},
        {"log_avg_balance": None, "log_web_visits": 0},
    ),
    (
        {},
        {
            "annual_income": None,
            "campaign_month": None,
            "campaign_is_weekend": 0,
            "credit_risk_flag": 0,
        },
    ),
    (
        {"campaign_date": datetime(2026, 10, 4, 23, 59)},
        {
            "campaign_date": date(2026, 10, 4),
            "campaign_quarter": 4,
            "campaign_dayofweek": 1,
            "campaign_is_weekend": 1,
        },
    ),
    (
        {"campaign_date": datetime(2026, 3, 6)},
        {"campaign_is_weekend": 0, "campaign_month_sin": 1},
    ),
    (
        {"campaign_date": datetime(2026, 11, 7)},
        {"campaign_dayofweek": 7, "campaign_month_sin": -0.5000000000000004},
    ),
    (
        {
            "annual_income": 120_000,
            "avg_monthly_balance": 10_000,
            "monthly_spend": 10_001,
        },
        {"high_value_customer": 1, "spend_to_income": 1},
    ),
    (
        {"annual_income": 1e9, "credit_score": 700},
        {"income_x_credit_score": 1750, "high_value_customer": 0},
    ),
    ({"digital_txn_ratio": 0.7, "mobile_logins_30d": 15}, {"digital_customer": 1}),
    ({"digital_txn_ratio": 0.7, "mobile_logins_30d": 14}, {"digital_customer": 0}),
    ({"digital_txn_ratio": 0.5, "mobile_logins_30d": 101}, {"digital_engagement": 0.7}),
    (
        {"credit_score": 600, "credit_utilization": 0.8, "delinquency_12m": 1},
        {"credit_risk_flag": 0},
    ),
    (
        {"delinquency_12m": 2},
        {"credit_risk_flag": 1, "delinquency_rate": 0.16666666666666666},
    ),
    ({"credit_utilization": nan}, {"credit_risk_flag": 1}),
    (
        {"existing_products": 3, "tenure_months": 24},
        {"product_penetration": 1, "tenure_x_products": 72},
    ),
    ({"existing_products": 3, "tenure_months": -12}, {"product_penetration": None}),
    ({"existing_products": 2**62, "tenure_months": 4}, {"tenure_x_products": None}),
    (
        {"mobile_logins_30d": 2**63 - 1, "web_visits_30d": 1},
        {"channel_engagement": None},
    ),
    ({"customer_segment": " Mass MARKET "}, {"customer_segment": "mass market"}),
    (
        {"customer_segment": "\tÉlite ", "employment_type": "  "},
        {"customer_segment": "\télite", "employment_type": ""},
    ),
]
# The malformed numbers and dates are synthetic test data.
NUMBER_CASES = {
    "12": 12.0,
    " \t-1.5e2\n": -150.0,
    "+.5": 0.5,
    "5.": 5.0,
    "1e-999": 0.0,
    **dict.fromkeys(
        [
            "",
            ".",
            "1e999",
            "NaN",
            "Infinity",
            "1d",
            "5%",
            "$5",
            "1,250",
            "0x10",
            "１２",
            "1 2",
            "1e",
            None,
        ]
    ),
}
DATE_CASES = {
    "2026-02-28": date(2026, 2, 28),
    " 2026-1-5T99:99 whatever": date(2026, 1, 5),
    "2026-3": date(2026, 3, 1),
    "2026\t": date(2026, 1, 1),
    **dict.fromkeys(
        [
            "2026-02-30",
            "2026-01-05x",
            "05/01/2026",
            "12026-1-1",
            "26-1-1",
            "2026-3 x",
            "0000",
            "",
            None,
        ]
    ),
}


@pytest.fixture(scope="module")
def derived(spark):
    rows = [{"record_id": i, **inputs} for i, (inputs, _) in enumerate(CASES)]
    return collect_by_key(
        derive_features(table(spark, "customer_records", rows)), "record_id"
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_derived_features_match_hand_computed_values(derived, number):
    _, expected = CASES[number]
    assert {name: derived[number][name] for name in expected} == expected


@pytest.mark.parametrize(
    ("parse", "cases"), [(parse_number, NUMBER_CASES), (parse_date, DATE_CASES)]
)
def test_parsers_return_parsed_value_or_null(spark, parse, cases):
    text_df = table(spark, "text string", [{"text": text} for text in cases])
    assert dict(text_df.select("text", parse(col("text"))).collect()) == cases


def test_parse_number_does_not_truncate_long_strings(spark):
    digits = "1" + "0" * 50_000
    text_df = table(
        spark, "text string", [{"text": f"{digits}e-50000"}, {"text": f"{digits}x"}]
    )
    assert [
        number for (number,) in text_df.select(parse_number(col("text"))).collect()
    ] == [1.0, None]


def test_required_column_derived_feature_and_model_input_counts():
    assert (len(REQUIRED_COLS), len(DERIVED_FEATURES), len(set(MODEL_INPUTS))) == (
        21,
        23,
        38,
    )


def test_derive_features_is_idempotent(features):
    assert_same_rows(derive_features(features), features)


def test_decimals_are_divided_as_doubles(spark):
    record_df = table(spark, "customer_records", [{}]).withColumn(
        "delinquency_12m", lit(Decimal(2))
    )
    assert derive_features(record_df).first().delinquency_rate == 2 / 12


def test_deduplication_keeps_latest_record_without_merging_columns(spark):
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 2, 1)
    rows = [
        {
            "customer_id": 1,
            "record_id": 9,
            "updated_at": earlier,
            "age": 30,
            "credit_score": 700,
        },
        {"customer_id": 1, "record_id": 2, "updated_at": later, "age": 31},
        {"customer_id": 1, "record_id": 3, "updated_at": later, "age": 32},
        {"customer_id": 1, "record_id": 10, "age": 33},
        {"record_id": 11, "updated_at": later},
    ]
    [latest] = build_features(table(spark, "customer_records", rows * 2)).collect()
    assert (latest.record_id, latest.age, latest.credit_score) == (3, 32, None)


def test_source_without_version_columns_keeps_one_row_per_customer(spark):
    rows = [{"customer_id": 1, "age": age, "credit_score": age} for age in (30, 31)]
    [row] = build_features(
        table(spark, "customer_records", rows).select(*REQUIRED_COLS)
    ).collect()
    assert row.age == row.credit_score


def test_column_names_are_normalized_and_extra_columns_pass_through(spark):
    records_df = (
        table(spark, "customer_records", [{"customer_id": 1}])
        .select(*REQUIRED_COLS)
        .withColumn("a.b c", lit(5))
    )
    unnormalized_df = records_df.toDF(
        *(f" {name.upper()}\t" for name in records_df.columns)
    )
    assert build_features(unnormalized_df).columns == [
        *REQUIRED_COLS,
        "a.b c",
        *DERIVED_FEATURES,
    ]


def test_rejects_colliding_column_names(spark):
    with pytest.raises(ValueError, match="collide.*age"):
        build_features(table(spark, "customer_records", []).withColumn("age ", lit(1)))


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        build_features(table(spark, "customer_records", []).drop("credit_score", "age"))
    assert exc_info.value.columns == ["age", "credit_score"]


def test_plan_prunes_columns_and_applies_group_limit_before_single_shuffle(
    spark, data_dir, capsys
):
    records_df = spark.read.parquet(f"{data_dir}/customer_records.parquet")
    plan = physical_plan(build_features(records_df).select("log_income"), capsys)
    assert (
        "ReadSchema: struct<record_id:bigint,customer_id:bigint,annual_income:double,updated_at"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    assert plan.count(") Exchange") == 1
    assert plan.index("1, Partial") < plan.index(") Exchange")


def test_category_lowercasing_is_unaffected_by_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    segments_df = table(
        spark, "segment string", [{"segment": " ÉLITE"}, {"segment": "PRIVÉ"}]
    )
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert segments_df.select(clean_category("segment")).collect() == [
            ("élite",),
            ("privé",),
        ]
    finally:
        locale.setDefault(original_locale)
