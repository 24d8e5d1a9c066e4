"""Codes and column names used by the input tables and reports."""

# Features describe the history year; the label and the quality report describe the outcome year.
HISTORY_YEAR = 1
OUTCOME_YEAR = 2
PLAN_YEARS = (HISTORY_YEAR, OUTCOME_YEAR)
DAYS_PER_YEAR = 365
MONTHS_PER_YEAR = 12

# Known values of service_category, plan_type and sex, in the order of the columns derived from them.
SERVICE_CATEGORIES = (
    "emergency",
    "inpatient",
    "outpatient",
    "pharmacy",
    "primary_care",
    "specialist",
)
VISIT_CATEGORIES = ("primary_care", "specialist")
OTHER_CATEGORY = "other"
PLAN_TYPES = ("HMO", "Medicaid MCO", "Medicare Advantage", "PPO")
SEXES = ("F", "M")

# The chronic conditions flagged on the roster, in column order.
CONDITIONS = ("diabetes", "chf", "copd", "ckd", "depression", "hypertension")
CONDITION_FLAGS = tuple(f"cond_{condition}" for condition in CONDITIONS)

# Area-level social determinants of health (SDOH) indices, in column order.
AREA_INDICES = (
    "adi_proxy",
    "food_insecurity_rate",
    "transport_barrier_rate",
    "broadband_access_rate",
)

# Default seed for all random number generation.
SEED = 42
