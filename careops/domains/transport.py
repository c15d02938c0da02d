"""Trip transforms: punctuality, SLAs, usage per participant, and the impact of late pickups on appointments."""

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    first_match,
    has_text,
    holds,
    indicator,
    minutes_between,
    one_of,
    rank_of,
    ratio,
    value_flags,
    vocabulary,
)
from careops.operators.latest import latest_per_key
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies of the transport feed. Vehicles are ordered by level of medical support, highest first.
VEHICLES = (
    "AMBULANCE",
    "STRETCHER_VAN",
    "WHEELCHAIR_VAN",
    "SEDAN",
    "RIDESHARE",
    "VOLUNTEER",
)
URGENT_VEHICLES = ("AMBULANCE", "STRETCHER_VAN")
DIRECTIONS = ("OUTBOUND", "RETURN")
STATUSES = ("SCHEDULED", "COMPLETED", "CANCELLED", "NO_SHOW", "IN_PROGRESS")
EQUIPMENT = ("WHEELCHAIR_LIFT", "STRETCHER", "OXYGEN", "BARIATRIC", "CAR_SEAT", "NONE")

MILEAGE_BANDS = {
    "UNKNOWN": "mileage IS NULL",
    "<5 MI": "mileage < 5",
    "5-15 MI": "mileage < 15",
    "15-30 MI": "mileage < 30",
}
LATE_PICKUP_MINUTES = 15


def cleanse_trips(staged: DataFrame) -> DataFrame:
    """Return the latest cleansed record for each trip with a non-blank id.

    The surrogate key is derived from the id alone, so a new version replaces the old one.
    """
    trips = cleanse_latest_records(
        staged.filter(has_text("transportation_id")),
        ["transportation_id"],
        "transport_sk",
        key_parts=["transportation_id"],
        codes="""participant_id appointment_id driver_id vehicle_id vendor_id center_id transport_type trip_direction
            trip_status special_equipment_needed""",
        text="cancellation_reason pickup_location dropoff_location",
    )
    return derive_columns(
        trips,
        transport_type=vocabulary("transport_type", VEHICLES),
        transport_type_rank=rank_of("transport_type", VEHICLES),
        trip_direction=vocabulary("trip_direction", DIRECTIONS),
        trip_status=vocabulary("trip_status", STATUSES),
        **value_flags("trip_status", STATUSES),
        is_unsuccessful_flag=one_of("trip_status", ("CANCELLED", "NO_SHOW")),
        is_cancelled_with_reason_flag=f"trip_status = 'CANCELLED' AND {has_text('cancellation_reason')}",
        special_equipment_needed=vocabulary(
            "special_equipment_needed", EQUIPMENT, missing="NONE"
        ),
        requires_special_equipment_flag=holds(
            "special_equipment_needed NOT IN ('', 'NONE')"
        ),
        **_punctuality_rules(),
        mileage="if(mileage < 0, NULL, mileage)",
        mileage_band=first_match(MILEAGE_BANDS, "30+ MI"),
        trip_date="to_date(ride_date)",
        trip_month="trunc(ride_date, 'month')",
        trip_day_of_week="dayofweek(ride_date) - 1",
        scheduled_pickup_hour="hour(ride_date)",
    )


def _punctuality_rules() -> dict[str, str]:
    """Return the SQL expressions for the punctuality columns.

    Only a trip that is completed, in progress or has a null status can breach its SLA.
    """
    delay = minutes_between("ride_date", "actual_pickup_time")
    is_sla_eligible = (
        f"{one_of('trip_status', ('COMPLETED', 'IN_PROGRESS'))} IS NOT FALSE"
    )
    sla_minutes = f"if({one_of('transport_type', URGENT_VEHICLES)}, 30, 60)"
    return {
        "pickup_delay_minutes": delay,
        "trip_duration_minutes": minutes_between(
            "actual_pickup_time", "actual_dropoff_time"
        ),
        "is_on_time_flag": f"{delay} BETWEEN -60 AND {LATE_PICKUP_MINUTES}",
        "is_late_pickup_flag": f"{delay} > {LATE_PICKUP_MINUTES}",
        "is_sla_breached_flag": holds(
            f"({is_sla_eligible}) AND {delay} > {sla_minutes}"
        ),
    }


def trip_fact(trips: DataFrame) -> DataFrame:
    """Build the trip fact table, deduplicated on the cleansed id.

    The record with the latest ``ride_date`` is kept, and a null ``ride_date`` sorts as the latest.
    """
    return project(
        latest_per_key(trips, ["transportation_id"], ["ride_date", "raw_id"]),
        """transportation_id participant_id ride_date trip_month pickup_location dropoff_location trip_status
        loaded_timestamp""",
        completed_flag=indicator("is_completed_flag"),
    )


def participant_load(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts per participant. ``active_days`` counts distinct pickup timestamps, not dates."""
    return summarize(
        trips,
        "participant_id",
        total_trips="count(*)",
        completed_trips="count_if(is_completed_flag)",
        active_days="count(DISTINCT ride_date)",
        trips_per_day=ratio("count(*)", "count(DISTINCT ride_date)"),
    )


def slot_performance(trips: DataFrame) -> DataFrame:
    """Count total, completed and cancelled trips per scheduled pickup time."""
    return summarize(
        trips.filter("ride_date IS NOT NULL"),
        "ride_date",
        total_trips="count(*)",
        completed_trips="count_if(is_completed_flag)",
        cancelled_trips="count_if(is_cancelled_flag)",
    )


def completion_rate(slots: DataFrame) -> DataFrame:
    """Add the ratio of completed trips to total trips."""
    return derive_columns(
        slots, completion_rate=ratio("completed_trips", "total_trips")
    )


def pickup_impact(appointments: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate appointment no-shows and late starts by center and outbound pickup outcome."""
    outbound = trips.filter("trip_direction = 'OUTBOUND'")
    pickup_stats = summarize(
        outbound,
        "appointment_id",
        rides="count(*)",
        worst_delay="max(pickup_delay_minutes)",
    )
    pickup_classes = {
        "NO_TRIP": "rides IS NULL",
        "NO_PICKUP": "worst_delay IS NULL",
        "LATE": f"worst_delay > {LATE_PICKUP_MINUTES}",
    }
    return summarize(
        derive_columns(
            appointments.join(pickup_stats, "appointment_id", "left"),
            pickup_class=first_match(pickup_classes, "NOT_LATE"),
        ),
        "center_id pickup_class",
        appointments="count(*)",
        no_shows="count_if(is_no_show_flag)",
        late_starts="count_if(is_late_start_flag)",
        avg_late_start_minutes="avg(late_start_minutes)",
    )
