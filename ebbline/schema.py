"""Subscriber record schema and the field groups used by the jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("gender", StringType()),
        StructField("senior_citizen", IntegerType()),
        StructField("partner", StringType()),
        StructField("dependents", StringType()),
        StructField("tenure", IntegerType()),
        StructField("phone_service", StringType()),
        StructField("multiple_lines", StringType()),
        StructField("internet_service", StringType()),
        StructField("online_security", StringType()),
        StructField("online_backup", StringType()),
        StructField("device_protection", StringType()),
        StructField("tech_support", StringType()),
        StructField("streaming_tv", StringType()),
        StructField("streaming_movies", StringType()),
        StructField("contract", StringType()),
        StructField("paperless_billing", StringType()),
        StructField("payment_method", StringType()),
        StructField("monthly_charges", DoubleType()),
        StructField("total_charges", StringType()),
        StructField("churn", StringType()),
    ]
)

RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
RECORD_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
)
CLEANED_DDL = RECORD_DDL.replace("total_charges string", "total_charges decimal(6,2)")

# Candidate model features: customer attributes that are known before the outcome.
CUSTOMER_FIELDS = tuple(
    name for name in RECORD_FIELDS if name not in ("customer_id", "churn")
)
CHARGE_FIELDS = ("monthly_charges", "total_charges")
AMOUNT_FIELDS = ("tenure", *CHARGE_FIELDS)
CATEGORY_FIELDS = tuple(name for name in CUSTOMER_FIELDS if name not in AMOUNT_FIELDS)

# Bin width for each numeric field in reports.
BAND_WIDTHS = {"tenure": 12, "monthly_charges": 10, "total_charges": 500}

# Add-on services that require internet service.
ADD_ON_FIELDS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

# Fields that the study cross-tabulates against the churn outcome.
PROFILE_FIELDS = (
    "gender",
    "senior_citizen",
    "dependents",
    "internet_service",
    "online_security",
    "tech_support",
    "contract",
    "paperless_billing",
)

RETAINED = "No"
CHURNED = "Yes"
# Each outcome's index is its numeric label.
OUTCOMES = (RETAINED, CHURNED)
