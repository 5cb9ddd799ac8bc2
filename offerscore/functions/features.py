"""Outlier caps and the 23 derived features, defined as Spark SQL over typed and capped attributes.

Models were trained on exactly this arithmetic, and many split thresholds equal observed feature values.
Results must therefore be bit-identical: do not simplify the formulas or reorder their operations.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from offerscore.functions.common import sql_double
from offerscore.schema import NUMERIC_COLS

# Business limits on amounts, as (lower, upper) bounds. Balances have no lower bound.
CAPS = {
    "annual_income": (18_000, 250_000),
    "monthly_spend": (100, 20_000),
    "avg_monthly_balance": (None, 100_000),
}

# Credit risk predicates, keyed by source column.
RISK_INDICATORS = {
    "credit_score": "credit_score < 600",
    "credit_utilization": "credit_utilization > 0.8D",
    "delinquency_12m": "delinquency_12m >= 2",
}


def _flag(condition: str) -> str:
    """Return SQL that evaluates to 1 when the condition is true, and 0 when it is false or null."""
    return f"if({condition}, 1, 0)"


CALENDAR_FEATURES = {
    "campaign_month": "month(campaign_date)",
    "campaign_quarter": "quarter(campaign_date)",
    "campaign_dayofweek": "dayofweek(campaign_date)",
    "campaign_is_weekend": _flag("dayofweek(campaign_date) IN (1, 7)"),
    "campaign_month_sin": "sin(2 * pi() * month(campaign_date) / 12)",
    "campaign_month_cos": "cos(2 * pi() * month(campaign_date) / 12)",
}
LOG_FEATURES = {
    "log_income": "log1p(annual_income)",
    "log_monthly_spend": "log1p(monthly_spend)",
    "log_avg_balance": "log1p(avg_monthly_balance)",
    "log_web_visits": "log1p(web_visits_30d)",
}
RATIO_FEATURES = {
    "spend_to_income": "monthly_spend / (annual_income / 12 + 1)",
    "balance_to_income": "avg_monthly_balance / (annual_income / 12 + 1)",
    "digital_engagement": "0.6D * digital_txn_ratio + 0.4D * (mobile_logins_30d / 101)",
    "channel_engagement": "try_add(mobile_logins_30d, web_visits_30d)",
    "product_penetration": "try_divide(existing_products, tenure_months / 12 + 1)",
    "delinquency_rate": "delinquency_12m / 12",
    "contact_pressure": "marketing_contacts_90d / 3",
}
FLAG_FEATURES = {
    "high_value_customer": _flag(
        "annual_income >= 120000 AND avg_monthly_balance >= 10000"
    ),
    "digital_customer": _flag("digital_txn_ratio >= 0.7D AND mobile_logins_30d >= 15"),
    "credit_risk_flag": _flag(" OR ".join(RISK_INDICATORS.values())),
}
INTERACTION_FEATURES = {
    "income_x_credit_score": "(annual_income / 100000) * credit_score",
    "digital_x_spend": "digital_txn_ratio * monthly_spend",
    "tenure_x_products": "try_multiply(tenure_months, existing_products)",
}
DERIVED_FEATURES = {
    **CALENDAR_FEATURES,
    **LOG_FEATURES,
    **RATIO_FEATURES,
    **FLAG_FEATURES,
    **INTERACTION_FEATURES,
}

MODEL_INPUTS = (*NUMERIC_COLS, *DERIVED_FEATURES)


def apply_caps(name: str) -> Column:
    """Clip an amount column to its caps. Nulls are preserved; NaN sorts highest, so it becomes the upper cap."""
    return expr(_cap_sql(name, name))


def build_input_overrides(attribute: str, value_sql: str) -> dict[str, str]:
    """Return SQL for each feature that depends on ``attribute``, substituting ``value_sql`` with any caps applied."""
    attribute_pattern = re.compile(rf"\b{attribute}\b")
    replacement = (
        f"({_cap_sql(attribute, value_sql) if attribute in CAPS else value_sql})"
    )
    formulas = {name: name for name in NUMERIC_COLS} | DERIVED_FEATURES
    return {
        name: attribute_pattern.sub(replacement, formula)
        for name, formula in formulas.items()
        if attribute_pattern.search(formula)
    }


def _cap_sql(name: str, value_sql: str) -> str:
    lower, upper = CAPS[name]
    lower_clause = (
        "" if lower is None else f"WHEN {value_sql} < {lower} THEN {sql_double(lower)}"
    )
    return f"CASE WHEN {value_sql} > {upper} THEN {sql_double(upper)} {lower_clause} ELSE {value_sql} END"
