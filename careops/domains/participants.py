"""Participant transforms: master records, segments, dimensions and family support."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records, get_latest_versions
from careops.functions import (
    clean,
    days_between,
    digits,
    first_match,
    has_text,
    holds,
    indicator,
    literal,
    one_of,
    part_count,
    title,
    today,
    value_flags,
    vocabulary,
)
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies of the participant feed.
GENDERS = ("MALE", "FEMALE", "NON_BINARY")
PROGRAM_STATUSES = ("ACTIVE", "DISENROLLED", "DECEASED", "ON_LEAVE")

# Postal codes of the 50 states, then the District of Columbia and the territories.
STATES = """AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC ND OH OK
    OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR VI GU AS MP""".split()

# Matches a ZIP or ZIP+4 code.
ZIP_CODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"

# Values of can_administer_meds that are treated as true.
TRUTHY_VALUES = ("yes", "y", "true", "1")

# SCD Type 2 tracked columns: a change in any of them creates a new version in the participant history.
TRACKED = (
    "program_status",
    "center_id",
    "primary_diagnosis",
    "preferred_language",
    "disenrollment_date",
    "address_line1",
    "zip_code",
    "phone_number",
)


def cleanse_participants(staged: DataFrame) -> DataFrame:
    """Return the latest cleansed record for each participant. A malformed ZIP code is set to null; the row is kept."""
    participants = cleanse_latest_records(
        staged,
        ["participant_id"],
        "participant_sk",
        codes="center_id insurance_id medicare_id medicaid_id gender preferred_language program_status state",
        text="""primary_diagnosis secondary_diagnoses address_line1 address_line2 zip_code emergency_contact_name
            emergency_contact_phone emergency_contact_relation""",
        names="city",
    )
    diagnosis_count = part_count("nullif(secondary_diagnoses, 'NA')")
    return derive_columns(
        participants.withColumnRenamed("date_of_birth", "date_of_birth_raw"),
        first_name=title("first_name"),
        last_name=title("last_name"),
        full_name=title("concat(first_name, ' ', last_name)"),
        gender=vocabulary("gender", GENDERS),
        program_status=vocabulary("program_status", PROGRAM_STATUSES),
        **value_flags("program_status", PROGRAM_STATUSES),
        is_active_enrolled_flag="program_status = 'ACTIVE' AND disenrollment_date IS NULL",
        enrollment_duration_days=days_between("enrollment_date", "disenrollment_date"),
        secondary_diagnosis_count=f"if(secondary_diagnoses != '', {part_count('secondary_diagnoses')}, 0)",
        has_medicare_flag=has_text("medicare_id"),
        has_medicaid_flag=has_text("medicaid_id"),
        is_dual_eligible_flag=f"{has_text('medicare_id')} AND {has_text('medicaid_id')}",
        zip_code=f"if(zip_code RLIKE r'{ZIP_CODE_PATTERN}', zip_code, NULL)",
        zip5="left(zip_code, 5)",
        is_valid_state_flag=one_of("state", STATES),
        phone_number=digits("phone_number"),
        phone_number_raw="phone_number",
        complexity_tier=first_match(
            {"LOW": f"{diagnosis_count} <= 1", "MEDIUM": f"{diagnosis_count} <= 4"},
            "HIGH",
        ),
    )


def age_participants(people: DataFrame, as_of: datetime) -> DataFrame:
    """Add age, tenure, overdue care review and validated birth date columns relative to ``as_of``.

    An out-of-range birth date is set to null. Age is the difference in calendar years from the raw birth date. A null
    age or tenure falls into the highest band.
    """
    age = f"({as_of.year} - year(date_of_birth_raw))"
    tenure = days_between("enrollment_date", today(as_of))
    review_interval = (
        f"CASE WHEN {age} >= 85 THEN 30 WHEN {age} >= 75 THEN 60 ELSE 90 END"
    )
    return derive_columns(
        people,
        date_of_birth=f"if(date_of_birth_raw BETWEEN DATE '1900-01-02' AND {today(as_of)}, date_of_birth_raw, NULL)",
        age_at_load=age,
        age_band=first_match(
            {"55-64": f"{age} < 65", "65-74": f"{age} < 75", "75-84": f"{age} < 85"},
            "85+",
        ),
        enrollment_age_days=f"if(is_active_flag, {tenure}, NULL)",
        enrollment_tenure_band=first_match(
            {
                "<1Y": f"{tenure} < 365",
                "1-3Y": f"{tenure} < 1095",
                "3-5Y": f"{tenure} < 1825",
            },
            "5Y+",
        ),
        is_care_review_overdue_flag=holds(
            f"is_active_flag IS NOT FALSE AND {tenure} > {review_interval}"
        ),
    )


def family_support(staged: DataFrame) -> DataFrame:
    """Flag (1 or 0) per participant whether any relative has ever reported being able to administer medication."""
    can_administer = indicator(one_of("lower(can_administer_meds)", TRUTHY_VALUES))
    return summarize(
        staged, "participant_id", can_administer_meds=f"max({can_administer})"
    )


def enrollment_events(staged: DataFrame) -> DataFrame:
    """Return enrolment dates and flags for every staged participant row, including superseded versions."""
    return project(
        staged,
        "participant_id enrollment_date disenrollment_date",
        enrolled_flag=indicator("enrollment_date IS NOT NULL"),
        disenrolled_flag=indicator("disenrollment_date IS NOT NULL"),
    )


def participant_snapshot(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return each participant's tracked columns, uncleansed, from the latest record loaded before ``as_of``."""
    latest = get_latest_versions(
        staged.filter(f"_loaded_at < {literal(as_of)}"), ["participant_id"]
    )
    return latest.selectExpr(
        "participant_id", *TRACKED, "_loaded_at AS loaded_timestamp"
    )


def roster_snapshot(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return the participants who were active just before ``as_of``, with their centers."""
    active = participant_snapshot(staged, as_of).filter(
        f"{clean('program_status')} = 'ACTIVE'"
    )
    return project(active, "participant_id center_id")


def participant_dimension(history: DataFrame) -> DataFrame:
    """Return the current version of each participant."""
    return history.filter("is_current").selectExpr(
        "participant_id", *TRACKED, "valid_from AS record_start_date"
    )


def participant_history_dimension(history: DataFrame) -> DataFrame:
    """Return every version of each participant with its validity period (SCD Type 2)."""
    return history.selectExpr(
        "participant_id",
        "valid_from AS record_start_date",
        "valid_to AS record_end_date",
        "if(is_current, 'CURRENT', 'HISTORICAL') AS record_status",
        *TRACKED,
    )
