"""Column name constants and schemas for the payment processor's tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = "payment_id"
TIME = "payment_date"
LABEL = "is_fraud_transaction"
PRICE = "price"
SCORE = "fraud_probability"
DECISION = "final_prediction"

MERCHANT = "merchant_id"
EMAIL = "buyer_email"
CARD = "card_identifier"
BIN_PREFIX = "bin_first_4"
CITY = "buyer_city"

# PII columns that identify a buyer or card. They are excluded from all feature tables and exports.
PERSONAL_COLUMNS = (
    "buyer_name",
    "buyer_surname",
    EMAIL,
    "buyer_gsm",
    "last_four_digits",
    CARD,
)

# Columns added to a feature table by training and scoring.
RESULT_COLUMNS = (
    SCORE,
    DECISION,
    "stage",
    "rounds",
    "predictors",
    "average_precision",
    "side",
    "fit_weight",
)

# Payments before this timestamp (UTC) form the training set; the rest form the holdout.
DEFAULT_CUTOFF = "2024-09-01"

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PAYMENTS = _table(
    payment_id=_LONG,
    payment_date=_TEXT,
    is_fraud_transaction=_LONG,
    price=_DOUBLE,
    installment=_LONG,
    is_threeds=_LONG,
    blockage_day_count=_LONG,
    settlement_period=_LONG,
    payment_source_id=_LONG,
    payment_channel=_TEXT,
    payment_group=_TEXT,
    payment_currency=_TEXT,
    payment_type=_TEXT,
    bin_number=_LONG,
    last_four_digits=_LONG,
    card_type=_TEXT,
    card_family=_TEXT,
    card_association=_TEXT,
    buyer_email=_TEXT,
    buyer_name=_TEXT,
    buyer_surname=_TEXT,
    buyer_gsm=_TEXT,
    buyer_city=_TEXT,
    buyer_country=_TEXT,
    merchant_id=_LONG,
    merchant_register_date=_TEXT,
    merchant_work_beginning_date=_TEXT,
    merchant_city=_TEXT,
    merchant_type=_TEXT,
    merchant_company_type=_TEXT,
    merchant_source_name=_TEXT,
    merchant_segment=_TEXT,
    merchant_onboarding_source=_TEXT,
)

MERCHANTS = StructType(
    [field for field in PAYMENTS if field.name.startswith("merchant_")]
)

PAYMENT_LINES = _table(
    line_id=_LONG, file_name=_TEXT, line_no=_LONG, delivered_at=_INSTANT, raw_line=_TEXT
)

PAYMENT_FEED = _table(
    payment_id=_LONG,
    payment_date=_INSTANT,
    received_at=_INSTANT,
    merchant_id=_LONG,
    price=_DOUBLE,
    is_threeds=_LONG,
    bin_number=_LONG,
    last_four_digits=_LONG,
    buyer_email=_TEXT,
    buyer_city=_TEXT,
)

SCORE_LOG = _table(
    payment_id=_LONG,
    payment_date=_INSTANT,
    is_fraud_transaction=_LONG,
    fraud_probability=_DOUBLE,
    final_prediction=_LONG,
)

SHADOW_LOG = _table(
    payment_id=_LONG,
    logged_at=_INSTANT,
    fraud_probability=_DOUBLE,
    latency_ms=_DOUBLE,
    call_status=_TEXT,
)

ANALYST_REVIEWS = _table(
    review_id=_LONG, payment_id=_LONG, reviewed_at=_INSTANT, verdict=_TEXT, note=_TEXT
)

TABLES = {
    "payments": PAYMENTS,
    "merchants": MERCHANTS,
    "payment_lines": PAYMENT_LINES,
    "payment_feed": PAYMENT_FEED,
    "score_log": SCORE_LOG,
    "shadow_log": SHADOW_LOG,
    "analyst_reviews": ANALYST_REVIEWS,
}
