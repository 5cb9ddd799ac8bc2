"""Column names and table schemas shared across jobs."""

KEY = "customer_id"
DATE = "campaign_date"
TARGET = "campaign_response"

# Numeric customer attributes in table order, with their data types in a typed source.
NUMERIC_TYPES = {
    "age": "bigint",
    "annual_income": "double",
    "tenure_months": "bigint",
    "credit_score": "bigint",
    "existing_products": "bigint",
    "monthly_spend": "double",
    "avg_monthly_balance": "double",
    "digital_txn_ratio": "double",
    "mobile_logins_30d": "bigint",
    "branch_visits_6m": "bigint",
    "web_visits_30d": "bigint",
    "credit_utilization": "double",
    "delinquency_12m": "bigint",
    "marketing_contacts_90d": "bigint",
    "days_since_last_txn": "bigint",
}
NUMERIC_COLS = tuple(NUMERIC_TYPES)
CATEGORICAL_COLS = ("customer_segment", "acquisition_channel", "employment_type")
ATTRIBUTE_COLS = (DATE, *NUMERIC_COLS, *CATEGORICAL_COLS, TARGET)
REQUIRED_COLS = (KEY, *ATTRIBUTE_COLS)

# Sort keys for a customer's versions, most significant first. Nulls sort as oldest.
RECORD_VERSION_COLS = ("updated_at", "record_id")
CHANGE_VERSION_COLS = ("changed_at", "change_id")

SCORE_OUTPUT_COLS = ("prediction_margin", "probability", "prediction", "score")

# An offer is open for this many days from the start of its run date.
RESPONSE_WINDOW_DAYS = 30

_ATTRIBUTE_SCHEMA = ", ".join(
    [
        f"{DATE} timestamp_ntz",
        *(f"{name} {dtype}" for name, dtype in NUMERIC_TYPES.items()),
        *(f"{name} string" for name in CATEGORICAL_COLS),
        f"{TARGET} int",
    ]
)

# Explicit schemas for tables read without schema inference: streaming sources and model tables.
TABLE_SCHEMAS = {
    "customer_records": (
        f"record_id bigint, customer_id bigint, {_ATTRIBUTE_SCHEMA}, updated_at timestamp_ntz, "
        "loaded_at timestamp_ntz, branch_code string, product_codes array<string>, "
        "consent struct<email: boolean, phone: boolean>, notes string"
    ),
    "customer_feed": (
        "change_id bigint, customer_id bigint, is_delete boolean, changed_at timestamp_ntz, "
        f"arrived_at timestamp_ntz, {_ATTRIBUTE_SCHEMA}"
    ),
    "score_log": (
        "score_id bigint, run_date date, customer_id bigint, customer_segment string, "
        "acquisition_channel string, probability double, campaign_response double"
    ),
    "response_events": (
        "response_id bigint, customer_id bigint, responded_at timestamp_ntz, received_at timestamp_ntz, "
        "response_channel string, deposit_amount decimal(14,2)"
    ),
    "model_versions": "model_version string, model_name string, model_type string, base_score double",
    "model_splits": (
        "model_version string, tree_no int, node_no int, feature string, threshold double, left_no int, right_no int"
    ),
    "model_leaves": "model_version string, tree_no int, node_no int, leaf_value double",
}
