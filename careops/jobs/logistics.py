"""Jobs for appointments, trips and meal deliveries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.backfill import monthly_runs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings

DAILY_MEAL_COLUMNS = """delivery_date total_deliveries delivered_count avg_delay late_deliveries delivery_success_rate
    late_delivery_rate"""


def silver_appointment(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver appointment table and return each appointment's type, status and start delay."""
    appointments = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_appointment"
    )
    return project(
        appointments,
        """raw_id appointment_id participant_id appointment_type appointment_status location_type is_completed_flag
        is_cancelled_flag is_no_show_flag duration_minutes_actual late_start_minutes is_late_start_flag
        is_recurring_flag""",
    )


def fact_appointment(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge new files, including late-arriving rows, into the appointment fact table (one row per normalized ID)."""
    warehouse = Warehouse.from_raw(
        spark, raw_dir, replace(settings, take_late_rows=True)
    )
    warehouse.refresh("silver_appointment", "fact_appointment")
    appointments = warehouse.read("fact_appointment")
    return project(
        appointments,
        """appointment_id participant_id provider_id center_id appointment_date appointment_status completed_flag
        no_show_flag loaded_timestamp""",
    )


def appointment_versioned_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load appointments over the last three monthly runs, retaining the version loaded by each run."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in monthly_runs(warehouse):
        run.refresh("silver_appointment")
    versions = warehouse.read("silver_appointment")
    return project(
        versions,
        "appointment_sk appointment_id participant_id appointment_status scheduled_date loaded_timestamp",
    )


def appointment_series(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each appointment with the root appointment of its series, resolved through parent links."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("appointment_series")


def silver_trip(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver trip table and return each trip's on-time metrics, mileage band and date parts."""
    trips = Warehouse.from_raw(spark, raw_dir, settings).publish("silver_trip")
    return project(
        trips,
        """raw_id participant_id center_id transport_type transport_type_rank pickup_delay_minutes trip_duration_minutes
        is_on_time_flag is_sla_breached_flag mileage mileage_band trip_date trip_day_of_week scheduled_pickup_hour""",
    )


def trip_incremental_upsert(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the silver and fact trip tables over the last three monthly runs, and return the fact table."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in monthly_runs(warehouse):
        run.refresh("silver_trip", "fact_trip")
    trips = warehouse.read("fact_trip")
    return project(
        trips,
        "transportation_id participant_id ride_date pickup_location dropoff_location trip_status completed_flag",
    )


def trip_file_upsert(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run :func:`trip_incremental_upsert`, selecting each increment by unprocessed files.

    No late-arriving rows are dropped, so the fact table matches a full rebuild.
    """
    return trip_incremental_upsert(
        spark, raw_dir, replace(settings, take_late_rows=True)
    )


def participant_trip_load(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return transportation usage per participant."""
    trip_usage = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_participant_trips"
    )
    return project(
        trip_usage,
        "participant_id total_trips completed_trips active_days trips_per_day",
    )


def trip_performance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return trip counts, cancellations and completion rate per scheduled pickup time."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read("mart_trip_performance")
    return project(
        metrics, "ride_date total_trips completed_trips cancelled_trips completion_rate"
    )


def pickup_delay_impact(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the association of late or missing pickups with late starts and no-shows, per center."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("pickup_delay_impact")


def silver_meal_delivery(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver meal delivery table and return its compliance, acceptance, temperature and delay columns."""
    meals = Warehouse.from_raw(spark, raw_dir, settings).publish("silver_meal_delivery")
    return project(
        meals,
        """raw_id meal_delivery_id participant_id delivery_type delivery_status participant_acceptance
        temperature_on_delivery is_delivery_compliant_flag hours_after_meal_date is_late_delivery_flag
        is_temperature_noncompliant_flag is_vendor_delivery_flag""",
    )


def fact_meal_delivery(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the meal delivery fact table (one row per normalized ID) and return its keys and outcome flags."""
    meals = Warehouse.from_raw(spark, raw_dir, settings).publish("fact_meal_delivery")
    return project(
        meals,
        """meal_delivery_sk delivery_id participant_id delivery_date delivered_flag is_refused_flag
        is_delivery_compliant_flag is_accepted_flag""",
    )


def meal_delivery_performance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the meal delivery fact table and return the daily volume, success and delay metrics derived from it."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    warehouse.publish("fact_meal_delivery")
    return project(warehouse.read("mart_meal_delivery"), DAILY_MEAL_COLUMNS)


def meal_performance_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the silver, fact and mart meal tables over the last three monthly runs, and return the daily metrics."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in monthly_runs(warehouse):
        run.refresh("silver_meal_delivery", "fact_meal_delivery", "mart_meal_delivery")
    return project(warehouse.read("mart_meal_delivery"), DAILY_MEAL_COLUMNS)


def meal_dimensions(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the meal and delivery dimensions, and return the meal dimension."""
    dim_meal = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "dim_meal", "dim_delivery"
    )
    return project(
        dim_meal,
        "meal_type dietary_restriction calorie_range is_clinical_dietary_need_flag",
    )


def delivery_dimension(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct combinations of meal delivery status and type, with a compliance flag."""
    dim_delivery = Warehouse.from_raw(spark, raw_dir, settings).read("dim_delivery")
    return project(
        dim_delivery, "delivery_status delivery_type is_delivery_compliant_flag"
    )
