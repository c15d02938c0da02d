"""Column mappings from the current feeds to the simpler schemas used by the basic tables.

Every schema also includes ``created_ts``, taken from the load timestamp, and ``arrival``, a tiebreaker for rows with
the same ``created_ts``. Columns missing from the main feed are null.
"""

from pyspark.sql import DataFrame

from careops.sources.feeds import FEEDS

NOT_DELIVERED = "CAST(NULL AS STRING)"

LAYOUTS = {
    "appointment": (
        "appointment_id",
        "participant_id",
        "provider_id",
        "to_date(scheduled_date) AS appointment_date",
        "appointment_type AS service_type",
        "appointment_status AS status",
    ),
    "caregiver": (
        "caregiver_id",
        "concat(trim(first_name), ' ', trim(last_name)) AS caregiver_name",
        f"{NOT_DELIVERED} AS phone",
        "specialty AS specialization",
        "employment_status AS status",
    ),
    "clinical_visit": (
        "visit_id",
        "participant_id",
        "provider_id",
        "to_date(visit_date) AS visit_date",
        "visit_type AS service_type",
        "primary_diagnosis_code AS diagnosis_code",
        f"{NOT_DELIVERED} AS status",
    ),
    "governance_rule": (
        "rule_id",
        "rule_name",
        "rule_category AS rule_type",
        "rule_description AS description",
        "effective_date",
        "CASE WHEN is_active THEN 'ACTIVE' WHEN NOT is_active THEN 'INACTIVE' END AS status",
    ),
    "meal_delivery": (
        "meal_delivery_id AS meal_id",
        "participant_id",
        "meal_date AS delivery_date",
        "meal_type",
        "delivery_status AS status",
    ),
    "notification": (
        "notification_id",
        "participant_id",
        "notification_type",
        "channel",
        "delivery_status AS status",
    ),
    "participant": (
        "participant_id",
        "first_name",
        "last_name",
        "gender",
        f"{NOT_DELIVERED} AS email",
        "phone_number AS phone",
        "program_status AS status",
    ),
    "provider": (
        "provider_id",
        "provider_name",
        "specialty",
        f"{NOT_DELIVERED} AS license_number",
        "phone_number AS phone",
        f"{NOT_DELIVERED} AS status",
    ),
    "transportation": (
        "transport_id",
        "participant_id",
        "pickup_address AS pickup_location",
        "dropoff_address AS destination",
        "scheduled_pickup_time AS pickup_time",
        "transport_status AS status",
    ),
}


def basic_layout(feed: str, raw: DataFrame) -> DataFrame:
    """Project a raw feed onto its basic schema, keeping all rows."""
    arrival_col = "record_no" if FEEDS[feed].shared_table else "_source_file"
    return raw.selectExpr(
        *LAYOUTS[feed], "_loaded_at AS created_ts", f"{arrival_col} AS arrival"
    )


def legacy_layout(raw: DataFrame) -> DataFrame:
    """Rename the metadata columns of a legacy feed, which already arrives in its basic schema."""
    return raw.withColumnsRenamed({"_loaded_at": "created_ts", "record_no": "arrival"})
