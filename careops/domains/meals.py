"""Meal delivery transformations: dietary restrictions, delivery outcomes, acceptance and delays."""

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    first_match,
    holds,
    hours_between,
    indicator,
    millisecond_text,
    one_of,
    ratio,
    surrogate_key,
    value_flags,
    vocabulary,
)
from careops.operators.latest import latest_per_key
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies for the meal feed.
MEAL_TYPES = ("BREAKFAST", "LUNCH", "DINNER", "SNACK")
DIETS = (
    "LOW_SODIUM",
    "DIABETIC",
    "PUREED",
    "KOSHER",
    "HALAL",
    "VEGETARIAN",
    "VEGAN",
    "RENAL",
    "LOW_FAT",
)
CLINICAL_DIETS = ("PUREED", "RENAL", "DIABETIC", "LOW_SODIUM")
DELIVERY_TYPES = ("HOME_DELIVERY", "CENTER_SERVED", "FAMILY_PROVIDED")
DELIVERY_STATUSES = ("DELIVERED", "NOT_DELIVERED", "REFUSED", "PARTIAL")
ACCEPTANCE_STATUSES = ("ACCEPTED", "REFUSED", "PARTIAL")
TEMPERATURES = ("HOT", "COLD", "AMBIENT")

CALORIE_RANGES = {
    "UNKNOWN": "calorie_count IS NULL",
    "VERY_LOW": "calorie_count < 200",
    "LOW": "calorie_count < 400",
    "NORMAL": "calorie_count <= 900",
}
LATE_DELIVERY_HOURS = 2

MEAL_DIMENSION_COLUMNS = (
    "meal_type dietary_restriction calorie_range is_clinical_dietary_need_flag"
)
DELIVERY_DIMENSION_COLUMNS = "delivery_status delivery_type is_delivery_compliant_flag"

FACT_FLAGS = (
    """is_delivered_flag is_not_delivered_flag is_refused_flag is_partial_delivery_flag
    is_delivery_compliant_flag is_accepted_flag is_participant_refused_flag is_temperature_noncompliant_flag
    is_late_delivery_flag""".split()
)


def cleanse_meals(staged_df: DataFrame) -> DataFrame:
    """Cleanse the latest version of each meal delivery.

    Delay is measured from midnight on the meal date, so any delivery at or after 03:00 is flagged as late.
    """
    meals_df = cleanse_latest_records(
        staged_df,
        ["meal_delivery_id"],
        "meal_delivery_sk",
        codes="""participant_id meal_plan_id delivery_caregiver_id vendor_id center_id meal_type dietary_restriction
            delivery_type delivery_status temperature_on_delivery participant_acceptance""",
        text="refused_reason notes",
    )
    delay_hours = hours_between("meal_date", "delivered_at")
    return derive_columns(
        meals_df,
        meal_type=vocabulary("meal_type", MEAL_TYPES),
        dietary_restriction=vocabulary(
            "dietary_restriction", DIETS, missing="NO_RESTRICTION"
        ),
        delivery_type=vocabulary("delivery_type", DELIVERY_TYPES),
        delivery_status=vocabulary("delivery_status", DELIVERY_STATUSES),
        participant_acceptance=vocabulary(
            "participant_acceptance", ACCEPTANCE_STATUSES
        ),
        temperature_on_delivery=vocabulary("temperature_on_delivery", TEMPERATURES),
        calorie_range=first_match(CALORIE_RANGES, "HIGH"),
        is_clinical_dietary_need_flag=one_of("dietary_restriction", CLINICAL_DIETS),
        **value_flags("delivery_status", ("DELIVERED", "NOT_DELIVERED", "REFUSED")),
        is_partial_delivery_flag="delivery_status = 'PARTIAL'",
        is_delivery_compliant_flag="delivery_status = 'DELIVERED' OR delivery_type = 'CENTER_SERVED'",
        is_accepted_flag="participant_acceptance = 'ACCEPTED'",
        is_participant_refused_flag="participant_acceptance = 'REFUSED'",
        is_partial_acceptance_flag="participant_acceptance = 'PARTIAL'",
        is_temperature_noncompliant_flag=holds(
            f"NOT {one_of('temperature_on_delivery', TEMPERATURES)}"
        ),
        hours_after_meal_date=delay_hours,
        is_late_delivery_flag=holds(f"{delay_hours} > {LATE_DELIVERY_HOURS}"),
        is_vendor_delivery_flag="vendor_id IS NOT NULL",
    )


def meal_dimension(meals_df: DataFrame) -> DataFrame:
    """Count meals for each observed combination of meal type, dietary restriction and calorie range."""
    return summarize(meals_df, MEAL_DIMENSION_COLUMNS, meal_count="count(*)")


def delivery_dimension(meals_df: DataFrame) -> DataFrame:
    """Count meals for each observed combination of delivery status and type."""
    return summarize(meals_df, DELIVERY_DIMENSION_COLUMNS, meal_count="count(*)")


def meal_fact(meals_df: DataFrame) -> DataFrame:
    """Build the meal fact, deduplicated by cleaned delivery ID, with null flags coalesced to false."""
    return project(
        latest_per_key(meals_df, ["meal_delivery_id"], ["loaded_timestamp", "raw_id"]),
        """participant_id delivery_caregiver_id vendor_id meal_type calorie_count delivery_type delivery_status
        temperature_on_delivery delivered_at hours_after_meal_date loaded_timestamp""",
        meal_delivery_sk=surrogate_key(
            "meal_delivery_id", millisecond_text("loaded_timestamp")
        ),
        delivery_id="meal_delivery_id",
        delivery_date="meal_date",
        delivered_flag=indicator("is_delivered_flag"),
        **{flag: holds(flag) for flag in FACT_FLAGS},
    )


def delivery_performance(fact_df: DataFrame) -> DataFrame:
    """Aggregate delivery counts and delays per meal date."""
    return summarize(
        fact_df,
        "delivery_date",
        total_deliveries="count(*)",
        delivered_count="count_if(is_delivered_flag)",
        late_deliveries="count_if(is_late_delivery_flag)",
        timed_deliveries="count(hours_after_meal_date)",
        total_delay_hours="sum(ifnull(hours_after_meal_date, 0))",
    )


def delivery_rates(days: DataFrame) -> DataFrame:
    """Add the average of the non-null delays, and the success and late rates over all deliveries."""
    return derive_columns(
        days,
        avg_delay=ratio("total_delay_hours", "timed_deliveries"),
        delivery_success_rate=ratio("delivered_count", "total_deliveries"),
        late_delivery_rate=ratio("late_deliveries", "total_deliveries"),
    )
