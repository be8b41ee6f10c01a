"""Explicit schemas of the input tables and of every stage table."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 15 application columns the profiler knows, in their fixed order.
APPLICATION_FIELDS = [
    ("SK_ID_CURR", LongType()),
    ("TARGET", IntegerType()),
    ("AMT_CREDIT", DoubleType()),
    ("AMT_ANNUITY", DoubleType()),
    ("AMT_INCOME_TOTAL", DoubleType()),
    ("DAYS_BIRTH", IntegerType()),
    ("DAYS_EMPLOYED", IntegerType()),
    ("CODE_GENDER", StringType()),
    ("NAME_CONTRACT_TYPE", StringType()),
    ("AMT_GOODS_PRICE", DoubleType()),
    ("CNT_FAM_MEMBERS", DoubleType()),
    ("REGION_RATING_CLIENT", IntegerType()),
    ("EXT_SOURCE_1", DoubleType()),
    ("EXT_SOURCE_2", DoubleType()),
    ("EXT_SOURCE_3", DoubleType()),
]
APPLICATION_COLUMNS = [name for name, _ in APPLICATION_FIELDS]
APPLICATIONS = _schema(*APPLICATION_FIELDS)
# Applications as delivered by the weekly loads.
APPLICATION_LOADS = _schema(*APPLICATION_FIELDS, ("loaded_at", TimestampType()))

CONTACT_ATTEMPTS = _schema(
    ("attempt_id", LongType()),
    ("SK_ID_CURR", LongType()),
    ("attempted_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("channel", StringType()),
    ("offer_type", StringType()),
    ("outcome", StringType()),
    ("responded", BooleanType()),
    ("duration_sec", IntegerType()),
    ("agent_id", IntegerType()),
    ("note", StringType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("SK_ID_CURR", LongType()),
    ("paid_at", TimestampType()),
    ("received_at", TimestampType()),
    ("amount", DoubleType()),
    ("method", StringType()),
    ("status", StringType()),
)

RISK_CONFIGS = _schema(
    ("config_id", LongType()),
    ("name", StringType()),
    ("body", StringType()),
    ("submitted_at", TimestampType()),
)

OFFER_RULES = _schema(
    ("rule_id", LongType()),
    ("rule_set", StringType()),
    ("dpd_bucket", StringType()),
    ("risk_tier", StringType()),
    ("offer_type", StringType()),
    ("discount_pct", IntegerType()),
    ("urgency_flag", BooleanType()),
    ("updated_at", TimestampType()),
)

PROFILE_FIELDS = [
    ("SK_ID_CURR", LongType()),
    ("TARGET", IntegerType()),
    ("AMT_CREDIT", DoubleType()),
    ("AMT_ANNUITY", DoubleType()),
    ("AMT_INCOME_TOTAL", DoubleType()),
    ("age_years", DoubleType()),
    ("employment_years", DoubleType()),
    ("CODE_GENDER", StringType()),
    ("NAME_CONTRACT_TYPE", StringType()),
    ("ext_score_avg", DoubleType()),
    ("dti", DoubleType()),
    ("CNT_FAM_MEMBERS", DoubleType()),
    ("REGION_RATING_CLIENT", IntegerType()),
    ("dpd_bucket", StringType()),
    ("risk_tier", StringType()),
    ("call_affinity_score", DoubleType()),
    ("sms_affinity_score", DoubleType()),
    ("email_affinity_score", DoubleType()),
    ("preferred_channel", StringType()),
    ("optimal_contact_window", StringType()),
]
OFFER_FIELDS = PROFILE_FIELDS + [
    ("offer_type", StringType()),
    ("discount_pct", IntegerType()),
    ("urgency_flag", BooleanType()),
    ("base_response_rate", DoubleType()),
    ("recovery_rate_if_responded", DoubleType()),
    ("expected_recovery_amt", DoubleType()),
]
RESULT_FIELDS = OFFER_FIELDS + [
    ("arm", StringType()),
    ("strategy_channel", StringType()),
    ("strategy_window", StringType()),
    ("strategy_offer", StringType()),
    ("strategy_response_rate", DoubleType()),
    ("responded", IntegerType()),
    ("amount_recovered", DoubleType()),
]

PROFILES = _schema(*PROFILE_FIELDS)
OFFERS = _schema(*OFFER_FIELDS)
RESULTS = _schema(*RESULT_FIELDS)
PROFILE_COLUMNS = [n for n, _ in PROFILE_FIELDS]
OFFER_COLUMNS = [n for n, _ in OFFER_FIELDS]
RESULT_COLUMNS = [n for n, _ in RESULT_FIELDS]

# The flat BI extract, in its fixed order.
BI_EXPORT_COLUMNS = [
    "SK_ID_CURR", "arm", "dpd_bucket", "risk_tier", "preferred_channel",
    "optimal_contact_window", "offer_type", "discount_pct", "urgency_flag",
    "strategy_channel", "strategy_window", "strategy_offer",
    "strategy_response_rate", "responded", "AMT_CREDIT", "amount_recovered",
    "expected_recovery_amt", "age_years", "employment_years", "dti",
    "ext_score_avg", "CODE_GENDER", "NAME_CONTRACT_TYPE", "REGION_RATING_CLIENT",
]

TABLE_SCHEMAS = {
    "applications": APPLICATION_LOADS,
    "contact_attempts": CONTACT_ATTEMPTS,
    "payments": PAYMENTS,
    "risk_configs": RISK_CONFIGS,
    "offer_rules": OFFER_RULES,
}
