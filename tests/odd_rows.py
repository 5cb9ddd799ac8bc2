"""Synthetic edge-case rows for each table. Omitted columns default to null."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

from offerscore.schema import NUMERIC_TYPES

HOT_CUSTOMER = 9_000_000_000
NOON = datetime(2026, 9, 6, 12)
MIDNIGHT = datetime(2026, 9, 22)

_DOUBLES = [name for name, dtype in NUMERIC_TYPES.items() if dtype == "double"]
_ATTRIBUTES = [
    {},
    {
        **dict.fromkeys(_DOUBLES, nan),
        "campaign_response": 1,
        "campaign_date": NOON,
        "customer_segment": "\tÉLITE ",
    },
    {
        **dict.fromkeys(_DOUBLES, inf),
        "campaign_response": 0,
        "campaign_date": NOON,
        "customer_segment": "   ",
    },
    {
        "annual_income": -inf,
        "monthly_spend": -inf,
        "credit_utilization": -inf,
        "campaign_response": 1,
    },
    {
        **dict.fromkeys(NUMERIC_TYPES, 0),
        **dict.fromkeys(_DOUBLES, -0.0),
        "campaign_response": 0,
        "campaign_date": NOON,
    },
    {
        **dict.fromkeys(NUMERIC_TYPES, -1),
        "tenure_months": -12,
        "campaign_response": 1,
        "campaign_date": NOON,
    },
    {
        "annual_income": 120_000,
        "avg_monthly_balance": 10_000,
        "digital_txn_ratio": 0.7,
        "mobile_logins_30d": 15,
    },
    {
        "credit_score": 600,
        "credit_utilization": 0.8,
        "delinquency_12m": 1,
        "age": 121,
        "campaign_response": 0,
    },
]
# Eight customers with one version each, then a hot key that accounts for about a third of the table.
_VERSIONS = [
    *(
        {"customer_id": HOT_CUSTOMER + 1 + n, **attributes}
        for n, attributes in enumerate(_ATTRIBUTES)
    ),
    *(
        {"customer_id": HOT_CUSTOMER, "credit_score": 500 + 37 * n % 200}
        for n in range(450)
    ),
]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    """Return the rows plus an exact duplicate of every seventh row."""
    return rows + rows[::7]


_RECORDS = [
    {
        "record_id": HOT_CUSTOMER + n,
        "updated_at": NOON - timedelta(n % 5) if n % 3 else None,
        **version,
    }
    for n, version in enumerate(_VERSIONS)
]
_CHANGES = [
    {
        **version,
        "change_id": HOT_CUSTOMER + n,
        "is_delete": n % 11 == 5,
        "changed_at": NOON - timedelta(hours=6 * (n * 7 % 40)),
        "arrived_at": NOON + timedelta(30 + n % 14),
    }
    for n, version in enumerate([*_VERSIONS[:90], {"customer_id": None}])
]
_TEXT = [
    "",
    " ",
    "\t12\n",
    "+.5e1",
    "5.",
    ".",
    "1e999",
    "-1e-999",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
    "１２",
    "1,250",
]
_DATES = [
    "2026",
    "2026-2",
    "2026-2-30",
    "2024-02-29T25:61",
    " 2026-1-5 x",
    "2026-01-05x",
    "0000-01-01",
    "12026-1-1",
]
_SCORES = [
    {"run_date": MIDNIGHT.date(), "probability": 0.0, "campaign_response": 1.0},
    {
        "run_date": MIDNIGHT.date() - timedelta(28),
        "probability": 1.0,
        "campaign_response": 0.0,
    },
    {"run_date": date(2026, 9, 29), "probability": 0.5, "campaign_response": nan},
]
_RESPONSE_TIMES = [
    None,
    MIDNIGHT,
    MIDNIGHT - timedelta(microseconds=1),
    MIDNIGHT + timedelta(2),
    NOON,
]

EDGE_CASE_ROWS = {
    "customer_records": _with_duplicates(
        [
            {**record, "loaded_at": NOON, "consent": {"email": None, "phone": True}}
            for record in _RECORDS
        ]
    ),
    "raw_snapshots": _with_duplicates(
        [
            {**record, "run_date": date(2026, 4 + 2 * (n % 3), 6)}
            for n, record in enumerate(_RECORDS[:8] + _RECORDS)
        ]
    ),
    "customer_feed": _with_duplicates(_CHANGES),
    "text_extracts": [
        {
            "line_id": HOT_CUSTOMER + n,
            "batch_name": "odd",
            "age": text,
            "campaign_response": text,
            "campaign_date": date_text,
        }
        for n, (text, date_text) in enumerate(zip(_TEXT, _DATES * 2))
    ],
    "score_log": [
        {"score_id": HOT_CUSTOMER + n, "customer_id": HOT_CUSTOMER, **row}
        for n, row in enumerate(_SCORES)
    ],
    "response_events": _with_duplicates(
        [
            {
                "response_id": HOT_CUSTOMER + n,
                "customer_id": HOT_CUSTOMER if n % 13 else None,
                "responded_at": _RESPONSE_TIMES[n % 5],
                "received_at": MIDNIGHT + timedelta(n % 9),
                "deposit_amount": Decimal("999999999999.99") if n % 2 else None,
            }
            for n in range(120)
        ]
    ),
    "model_versions": [],
    "model_splits": [],
    "model_leaves": [],
}
