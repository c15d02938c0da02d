"""Catalog of warehouse datasets, with each one's transformation, inputs and materialization strategy.

An input named ``raw_<feed>`` refers to the unprocessed source feed. Datasets are listed in dependency order.
"""

from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import DataFrame

from careops.domains import (
    appointments,
    assessments,
    audit,
    basic,
    caregivers,
    credentials,
    dispensers,
    governance,
    identity,
    meals,
    medications,
    notifications,
    organizations,
    participants,
    providers,
    services,
    tasks,
    transport,
    utilization,
    visits,
    workload,
)
from careops.operators.shaping import project
from careops.plans.datasets import (
    LOAD_MONTH,
    FileAppendTable,
    IncrementalTable,
    MergedTable,
    Table,
    VersionedTable,
    View,
)
from careops.plans.followers import (
    CreditFact,
    KeyedFact,
    JournalTotalsTable,
    TaskJournal,
    TaskTable,
)
from careops.plans.patches import AdditiveMart, DeduplicatedTable, RecordTable
from careops.plans.snapshots import History
from careops.sources.basic_layouts import LAYOUTS, basic_layout, legacy_layout
from careops.sources.staging import stage
from careops.sources.tables import UNPARTITIONED, Layout

STAGED_FEEDS = {
    "stg_participant": "participant",
    "stg_caregiver_assignment": "caregiver_assignment",
    "stg_task_instance": "task_instance",
    "stg_appointment": "appointment",
    "stg_visit": "clinical_visit",
    "stg_medication": "medication",
    "stg_meal_delivery": "meal_delivery",
    "stg_trip": "transportation",
    "stg_notification": "notification",
    "stg_audit_log": "audit_log",
    "stg_care_plan_activity": "care_plan_activity",
    "stg_assessment": "clinical_assessment",
    "stg_family_support": "family_support",
    "stg_identity_link": "identity_link",
    "stg_caregiver": "caregiver",
    "stg_provider": "provider",
    "stg_violation": "violation",
    "stg_task_template": "task_template",
    "stg_governance_rule": "governance_rule",
    "stg_center": "center",
    "stg_organization": "service_area",
}

BY_TRIP_MONTH = Layout(partition_by="trip_month", lookup_by="transportation_id")
BY_MONTH = Layout(partition_by="month")
BY_EVENT_DATE = Layout(partition_by="event_date", gather=True, lookup_by="audit_log_id")


def _projection_view(name: str, columns: str = "*") -> View:
    def select_columns(df: DataFrame) -> DataFrame:
        """Expose the input, or a subset of its columns, under the dataset name that reports use."""
        return project(df, columns)

    return View(select_columns, name)


STAGING = {
    name: View(partial(stage, feed), f"raw_{feed}")
    for name, feed in STAGED_FEEDS.items()
}

PARTICIPANTS = {
    "silver_participant": VersionedTable(
        participants.cleanse_participants,
        "stg_participant",
        version_key="participant_sk",
        ageing=participants.age_participants,
    ),
    "int_family_support": View(participants.family_support, "stg_family_support"),
    "silver_family_support": _projection_view("int_family_support"),
    "fact_enrollment_event": Table(participants.enrollment_events, "stg_participant"),
    "history_participant": History(
        participants.participant_snapshot,
        "stg_participant",
        key="participant_id",
        tracked=participants.TRACKED,
    ),
    "history_roster": History(
        participants.roster_snapshot,
        "stg_participant",
        key="participant_id",
        tracked=("center_id",),
    ),
    "dim_participant": Table(participants.participant_dimension, "history_participant"),
    "dim_participant_history": Table(
        participants.participant_history_dimension, "history_participant"
    ),
}

WORKFORCE = {
    "silver_caregiver": VersionedTable(
        caregivers.cleanse_caregivers,
        "stg_caregiver",
        version_key="caregiver_sk",
        ageing=caregivers.age_caregivers,
    ),
    "silver_caregiver_assignment": VersionedTable(
        caregivers.cleanse_assignments,
        "stg_caregiver_assignment",
        version_key="assignment_sk",
        ageing=caregivers.age_assignments,
    ),
    "history_caregiver": History(
        caregivers.caregiver_snapshot,
        "stg_caregiver",
        key="caregiver_id",
        tracked=caregivers.SCD_TRACKED_COLUMNS,
    ),
    "dim_caregiver": Table(caregivers.caregiver_dimension, "history_caregiver"),
    "int_care_plan_activity": FileAppendTable(
        tasks.planned_activities, "stg_care_plan_activity"
    ),
    "silver_care_plan_activity": _projection_view(
        "int_care_plan_activity",
        "care_plan_activity_id participant_id program_year activity_type source_system loaded_at",
    ),
    "int_task_template": Table(tasks.task_templates, "stg_task_template"),
    "int_task": FileAppendTable(
        tasks.parsed_tasks,
        "stg_task_instance",
        layout=Layout(lookup_by="care_plan_activity_id"),
    ),
    "int_valid_task": View(tasks.valid_tasks, "int_task"),
    "int_task_with_template": View(tasks.described_tasks, "int_task int_task_template"),
    "int_homecare_task": View(
        tasks.homecare_tasks, "int_task_with_template silver_care_plan_activity"
    ),
    "int_care_team": Table(
        workload.care_teams, "silver_caregiver_assignment silver_participant", aged=True
    ),
    "int_caregiver_days": TaskJournal(
        workload.credited_days,
        "int_task silver_care_plan_activity int_care_team",
        key=f"{workload.WEEKLY_KEY_COLUMNS} activity_date",
        watched="participant_id caregiver_id center_id",
    ),
    "int_caregiver_totals": JournalTotalsTable(
        workload.caregiver_totals, "int_caregiver_days", key="caregiver_id center_id"
    ),
    "int_activity_center": View(
        tasks.activity_centers, "silver_care_plan_activity silver_participant"
    ),
    "silver_task": TaskTable(
        tasks.tasks_with_center,
        "int_task_with_template int_activity_center",
        watched="task_name task_category participant_id center_id",
        layout=Layout(partition_by="task_month"),
    ),
    "silver_task_instance": _projection_view("silver_task"),
    "fact_task": TaskTable(
        tasks.task_fact, "int_task_with_template", watched="task_name task_category"
    ),
    "fact_caregiver_activity": CreditFact(
        workload.caregiver_activity,
        "int_task_with_template silver_care_plan_activity int_care_team",
        watched="task_name task_category participant_id caregiver_id center_id is_active_flag",
        layout=Layout(partition_by="activity_month", dense=True),
    ),
    "int_homecare_minutes": TaskJournal(
        tasks.homecare_minutes,
        "int_task int_task_template silver_care_plan_activity",
        key="program_year task_category",
        watched="program_year task_category",
    ),
    "int_task_durations": TaskJournal(
        tasks.duration_counts,
        "int_task int_task_template int_activity_center",
        key=tasks.DURATION_GROUP_COLUMNS,
        watched="task_category participant_id center_id",
    ),
    "mart_homecare_share": Table(tasks.homecare_share, "int_homecare_minutes"),
    "mart_task_by_site": Table(tasks.durations_by_site, "int_task_durations"),
    "mart_task_daily": Table(tasks.daily_metrics, "int_task_durations"),
    "mart_caregiver_daily": JournalTotalsTable(
        workload.daily_workload,
        "int_caregiver_days",
        key="caregiver_id center_id activity_date",
        period="activity_date",
        layout=BY_MONTH,
    ),
    "mart_caregiver_weekly": JournalTotalsTable(
        workload.weekly_workload,
        "int_caregiver_days",
        key=workload.WEEKLY_KEY_COLUMNS,
        period="week_start_date",
        layout=BY_MONTH,
    ),
    "mart_caregiver_performance": Table(
        workload.task_performance, "int_caregiver_totals"
    ),
    "mart_caregiver_task_rates": Table(
        workload.task_rates,
        "mart_caregiver_performance",
        layout=Layout(cluster_by=("center_id", "caregiver_id")),
    ),
    "mart_caregiver_utilization": Table(
        workload.utilization, "mart_caregiver_performance"
    ),
    "mart_center_operations": MergedTable(
        workload.center_operations, "int_caregiver_totals", key="center_id"
    ),
}

CLINICAL = {
    "silver_visit": VersionedTable(
        visits.cleanse_visits,
        "stg_visit",
        version_key="visit_sk",
        ageing=visits.age_visits,
    ),
    "int_latest_assessment": View(assessments.latest_assessments, "stg_assessment"),
    "silver_assessment": View(assessments.current_scores, "int_latest_assessment"),
    "fact_assessment": Table(assessments.assessment_fact, "stg_assessment"),
    "fact_visit": RecordTable(
        visits.visit_fact, "silver_visit", ageing=visits.age_visits
    ),
    "fact_provider_day": AdditiveMart(
        visits.provider_days,
        "fact_visit",
        key="provider_id center_id activity_date",
        rates=visits.known_minutes,
        period="activity_date",
        layout=BY_MONTH,
    ),
    "fact_follow_up": AdditiveMart(
        visits.follow_up_counts,
        "fact_visit",
        aged=True,
        key="participant_id center_id",
        due_by="follow_up_due_date",
    ),
    "fact_clinical_quality": AdditiveMart(
        visits.clinical_quality,
        "fact_visit",
        key="center_id",
        rates=visits.completeness,
    ),
    "int_caregiver_visit_time": AdditiveMart(
        visits.caregiver_visit_time,
        "fact_visit",
        key="caregiver_id",
        rates=visits.time_per_visit,
    ),
    "mart_assessment_latency": Table(
        assessments.visit_latency, "fact_assessment fact_visit"
    ),
    "mart_caregiver_efficiency": Table(
        workload.caregiver_efficiency, "int_caregiver_visit_time int_caregiver_totals"
    ),
    "mart_clinical_performance": AdditiveMart(
        visits.performance_by_time,
        "fact_visit",
        key="center_id visit_date",
        rates=visits.performance_rates,
        period="visit_date",
        layout=BY_MONTH,
    ),
    "mart_visit_daily": AdditiveMart(
        visits.performance_by_day,
        "fact_visit",
        key="center_id visit_day",
        rates=visits.performance_rates,
        period="visit_day",
        layout=BY_MONTH,
    ),
    "mart_hospitalization_risk": AdditiveMart(
        visits.hospitalization_risk,
        "fact_visit",
        aged=True,
        key="participant_id",
        rates=visits.graded_risk,
        due_by="follow_up_due_date",
    ),
    "mart_hospitalization_summary": Table(
        visits.risk_summary, "mart_hospitalization_risk"
    ),
    "mart_vitals_risk": AdditiveMart(
        visits.vitals_risk, "fact_visit", key="participant_id"
    ),
}

MEDICATION = {
    "silver_medication": VersionedTable(
        medications.cleanse_medications,
        "stg_medication",
        version_key="medication_sk",
        ageing=medications.age_medications,
    ),
    "int_medication_risk": View(dispensers.medication_risk, "stg_medication"),
    "silver_medication_risk": _projection_view("int_medication_risk"),
    "int_medication_exposure": AdditiveMart(
        medications.cost_and_safety,
        "silver_medication",
        key="participant_id",
        rates=medications.exposure_rates,
    ),
    "fact_medication": Table(medications.medication_fact, "stg_medication"),
    "mart_medication": RecordTable(
        medications.medication_lifecycle,
        "silver_medication",
        ageing=medications.age_lifecycle,
    ),
    "mart_medication_adherence": Table(
        medications.adherence,
        "mart_medication",
        aged=True,
        layout=Layout(cluster_by=("participant_id",)),
    ),
    "mart_medication_complexity": Table(
        medications.regimen_complexity, "fact_medication"
    ),
    "mart_medication_demand": Table(medications.demand, "fact_medication"),
    "mart_medication_cost": Table(medications.cost, "int_medication_exposure"),
    "mart_medication_safety": Table(medications.safety, "int_medication_exposure"),
    "mart_medication_by_site": AdditiveMart(
        medications.prescribing_by_site,
        "silver_medication",
        key="center_id",
        rates=medications.prescribing_rates,
    ),
    "mart_dispenser_candidates": Table(
        dispensers.candidates,
        "silver_participant silver_assessment silver_medication_risk silver_family_support",
    ),
    "mart_dispenser_summary": Table(
        dispensers.candidate_summary, "mart_dispenser_candidates"
    ),
}

LOGISTICS = {
    "silver_appointment": VersionedTable(
        appointments.cleanse_appointments,
        "stg_appointment",
        version_key="appointment_sk",
        merges_on_version_key=True,
        layout=Layout(partition_by=LOAD_MONTH, lookup_by="appointment_id"),
    ),
    "fact_appointment": KeyedFact(
        appointments.appointment_fact,
        "silver_appointment",
        key="appointment_id",
        layout=Layout(partition_by="appointment_month", lookup_by="appointment_id"),
    ),
    "silver_meal_delivery": VersionedTable(
        meals.cleanse_meals,
        "stg_meal_delivery",
        version_key="meal_delivery_sk",
        layout=Layout(partition_by=LOAD_MONTH, lookup_by="meal_delivery_id"),
    ),
    "dim_meal": AdditiveMart(
        meals.meal_dimension, "silver_meal_delivery", key=meals.MEAL_DIMENSION_COLUMNS
    ),
    "dim_delivery": AdditiveMart(
        meals.delivery_dimension,
        "silver_meal_delivery",
        key=meals.DELIVERY_DIMENSION_COLUMNS,
    ),
    "fact_meal_delivery": DeduplicatedTable(
        meals.meal_fact,
        "silver_meal_delivery",
        key="meal_delivery_id",
        stored_key="delivery_id",
        layout=Layout(partition_by=LOAD_MONTH, lookup_by="delivery_id"),
    ),
    "mart_meal_delivery": AdditiveMart(
        meals.delivery_performance,
        "fact_meal_delivery",
        key="delivery_date",
        rates=meals.delivery_rates,
    ),
    "silver_trip": IncrementalTable(
        transport.cleanse_trips, "stg_trip", layout=BY_TRIP_MONTH
    ),
    "fact_trip": KeyedFact(
        transport.trip_fact,
        "silver_trip",
        key="transportation_id",
        layout=BY_TRIP_MONTH,
    ),
    "mart_participant_trips": Table(transport.participant_load, "silver_trip"),
    "mart_trip_performance": AdditiveMart(
        transport.slot_performance,
        "silver_trip",
        key="ride_date",
        rates=transport.completion_rate,
        period="ride_date",
        layout=BY_MONTH,
    ),
}

NOTIFICATIONS = {
    "silver_notification": VersionedTable(
        notifications.cleanse_notifications,
        "stg_notification",
        version_key="notification_sk",
        ageing=notifications.age_notifications,
    ),
    "mart_center_daily": AdditiveMart(
        notifications.daily_by_center,
        "silver_notification",
        key="metric_date center_id",
        rates=notifications.daily_rates,
    ),
    "mart_notification_daily": AdditiveMart(
        notifications.daily_by_channel,
        "silver_notification",
        key="notification_date center_id channel",
        rates=notifications.daily_rates,
        period="notification_date",
        layout=BY_MONTH,
    ),
    "mart_notification_engagement": AdditiveMart(
        notifications.engagement,
        "silver_notification",
        key=notifications.NOTIFICATION_DIMENSION_COLUMNS,
        rates=notifications.reading_rates,
    ),
    "mart_notification_by_entity": Table(
        notifications.outcomes_by_entity, "silver_notification"
    ),
    "mart_notification_issues": Table(
        notifications.issues, "silver_notification", aged=True
    ),
}

NETWORK = {
    "silver_organization": Table(
        organizations.cleanse_service_areas,
        "stg_organization",
        ageing=organizations.age_service_areas,
    ),
    "silver_center": _projection_view(
        "stg_center", "center_id center_name region loaded_at"
    ),
    "int_center_scorecard": View(
        organizations.center_scorecard, "silver_organization", aged=True
    ),
    "int_organization_scorecard": View(
        organizations.organization_scorecard, "silver_organization", aged=True
    ),
    "mart_center_master": Table(
        organizations.center_master, "silver_center silver_organization"
    ),
    "mart_center_coverage": Table(
        organizations.service_coverage, "silver_organization"
    ),
    "mart_center_comparison": Table(
        organizations.center_comparison, "silver_organization"
    ),
    "mart_center_quality": Table(organizations.center_quality, "int_center_scorecard"),
    "mart_center_utilization": Table(
        organizations.center_utilization, "silver_organization"
    ),
    "mart_organization_compliance": Table(
        organizations.organization_compliance, "int_organization_scorecard"
    ),
    "mart_organization_performance": Table(
        organizations.organization_performance, "int_organization_scorecard"
    ),
    "silver_provider": VersionedTable(
        providers.cleanse_providers,
        "stg_provider",
        version_key="provider_sk",
        ageing=providers.age_providers,
    ),
    "mart_provider_compliance": Table(
        providers.contract_compliance, "silver_provider", aged=True
    ),
    "mart_provider_network": Table(providers.network, "silver_provider", aged=True),
    "mart_provider_coverage": Table(providers.coverage, "mart_provider_network"),
}

COMPLIANCE = {
    "silver_governance_rule": Table(
        governance.cleanse_rules, "stg_governance_rule", dated=True
    ),
    "dim_governance_rule": Table(governance.rule_dimension, "silver_governance_rule"),
    "silver_violation": VersionedTable(
        governance.cleanse_violations,
        "stg_violation",
        version_key="violation_sk",
        ageing=governance.age_violations,
    ),
    "int_violation_metrics": Table(
        governance.violation_metrics, "stg_violation stg_governance_rule"
    ),
    "fact_violation": Table(
        governance.violation_fact, "stg_violation dim_governance_rule"
    ),
    "mart_compliance_dashboard": Table(
        governance.compliance_dashboard, "fact_violation"
    ),
    "silver_identity_link": VersionedTable(
        identity.cleanse_links, "stg_identity_link", version_key="identity_link_sk"
    ),
    "mart_identity_resolution": Table(identity.resolution, "silver_identity_link"),
    "mart_identity_map": Table(identity.cross_system_map, "mart_identity_resolution"),
    "silver_audit_log": IncrementalTable(
        audit.cleanse_audit_log,
        "stg_audit_log",
        key="audit_log_id",
        input_stamp="loaded_at",
        stamp="updated_at",
        layout=Layout(partition_by="event_month"),
    ),
    "mart_audit_feed": IncrementalTable(
        audit.audit_feed,
        "silver_audit_log",
        key="audit_log_id",
        input_stamp="updated_at",
        stamp="updated_at",
        layout=BY_EVENT_DATE,
    ),
}

MAIN = (
    STAGING
    | PARTICIPANTS
    | WORKFORCE
    | CLINICAL
    | MEDICATION
    | LOGISTICS
    | NOTIFICATIONS
    | NETWORK
    | COMPLIANCE
)

# Analyses that are computed on demand and excluded from builds.
ANALYSES = {
    "acute_care_episodes": View(utilization.acute_episodes, "fact_visit", dated=True),
    "appointment_series": View(appointments.appointment_series, "silver_appointment"),
    "assessment_trends": View(assessments.score_trends, "fact_assessment"),
    "caregiver_caseload": View(
        caregivers.caseload, "silver_caregiver silver_caregiver_assignment", dated=True
    ),
    "center_census_monthly": View(
        utilization.monthly_census, "silver_participant fact_visit", dated=True
    ),
    "credential_lapses": View(
        credentials.lapses,
        "fact_visit silver_appointment silver_medication stg_provider stg_caregiver",
    ),
    "follow_up_closure": View(visits.follow_up_closure, "fact_visit", dated=True),
    "identity_clusters": View(identity.clusters, "silver_identity_link"),
    "medication_fills": View(medications.fills, "stg_medication", dated=True),
    "medication_overlap": View(medications.overlap, "stg_medication", dated=True),
    "organization_rollup": View(
        organizations.organization_rollup, "silver_organization"
    ),
    "participant_care_profile": View(
        services.care_profile,
        "silver_participant fact_visit silver_medication silver_appointment silver_trip silver_meal_delivery",
        aged=True,
    ),
    "participant_timeline": Table(
        services.timeline,
        """fact_visit silver_appointment silver_medication silver_trip silver_meal_delivery fact_assessment
        raw_task_instance silver_care_plan_activity""",
        layout=Layout(lookup_by="participant_id"),
    ),
    "participants_served": View(
        services.participants_served, "fact_visit silver_meal_delivery silver_trip"
    ),
    "phi_access_review": View(
        audit.access_review,
        "silver_audit_log silver_caregiver silver_caregiver_assignment",
    ),
    "pickup_delay_impact": View(
        transport.pickup_impact, "silver_appointment silver_trip"
    ),
    "refill_supply_gaps": View(medications.supply_gaps, "medication_fills", dated=True),
    "supervisor_chains": View(caregivers.supervisor_chains, "silver_caregiver"),
    "task_assignment_coverage": View(
        workload.assignment_coverage,
        "int_task silver_care_plan_activity silver_caregiver_assignment",
    ),
    "task_duration_percentiles": View(
        tasks.duration_percentiles,
        "int_valid_task int_task_template int_activity_center",
    ),
    "visits_in_context": View(visits.visits_in_context, "fact_visit stg_participant"),
}

# First-generation tables, which are built separately.
BASIC = {
    **{
        f"layout_{feed}": View(partial(basic_layout, feed), f"raw_{feed}")
        for feed in LAYOUTS
    },
    "basic_appointment": Table(basic.appointments, "layout_appointment", dated=True),
    "basic_caregiver": Table(basic.caregivers, "layout_caregiver"),
    "basic_visit": Table(basic.visits, "layout_clinical_visit"),
    "basic_governance_rule": Table(
        basic.governance_rules, "layout_governance_rule", dated=True
    ),
    "basic_meal_delivery": Table(basic.meals, "layout_meal_delivery", dated=True),
    "basic_notification": Table(basic.notifications, "layout_notification"),
    "basic_participant": Table(basic.participants, "layout_participant"),
    "basic_provider": Table(basic.providers, "layout_provider"),
    "basic_trip": Table(basic.trips, "layout_transportation"),
    "kpi_appointment_breakdowns": Table(basic.appointment_kpis, "basic_appointment"),
    "kpi_appointments": Table(basic.daily_kpis, "kpi_appointment_breakdowns"),
    "kpi_providers": Table(basic.provider_kpis, "kpi_appointment_breakdowns"),
    "kpi_services": Table(basic.service_kpis, "kpi_appointment_breakdowns"),
    "kpi_engagement": Table(
        basic.engagement,
        "basic_participant basic_appointment basic_meal_delivery basic_trip",
    ),
    "kpi_participants": Table(basic.participant_count, "basic_participant"),
    "kpi_participant_trips": Table(basic.participant_trips, "basic_trip"),
    "kpi_dashboard": Table(
        basic.dashboard,
        "basic_participant basic_appointment basic_meal_delivery basic_visit",
    ),
}

# The same transformations for the four feeds still using the first-generation schema, which populates every column.
LEGACY = {
    **{
        f"layout_legacy_{feed}": View(legacy_layout, f"raw_legacy_{feed}")
        for feed in ("participant", "caregiver", "clinical_visit", "provider")
    },
    "legacy_participant": Table(basic.participants, "layout_legacy_participant"),
    "legacy_caregiver": Table(basic.caregivers, "layout_legacy_caregiver"),
    "legacy_visit": Table(basic.visits, "layout_legacy_clinical_visit"),
    "legacy_provider": Table(basic.providers, "layout_legacy_provider"),
}

DATASETS: dict[str, View] = MAIN | ANALYSES | BASIC | LEGACY

# Layouts of partitioned tables that are not in DATASETS: logs and streaming sinks.
EXTRA_TABLE_LAYOUTS = {
    "clock_log": Layout(partition_by="as_of"),
    "workload_changes": Layout(partition_by="run_no"),
    "live_trip": Layout(partition_by="trip_month", lookup_by="raw_id"),
    "live_audit_feed": BY_EVENT_DATE,
    "live_notification": Layout(partition_by="month", lookup_by="raw_id"),
    "live_center_daily": BY_MONTH,
    "live_participant_state": Layout(partition_by="month", lookup_by="participant_id"),
    "live_participant_history": Layout(
        partition_by="ended_month", lookup_by="participant_id"
    ),
    "live_phi_access": BY_MONTH,
    "live_phi_access_hourly": BY_MONTH,
}


def get_layout(name: str) -> Layout:
    """Return the storage layout of the named table."""
    dataset = DATASETS.get(name)
    return (
        dataset.layout
        if isinstance(dataset, Table)
        else EXTRA_TABLE_LAYOUTS.get(name, UNPARTITIONED)
    )


def stored(names: Iterable[str]) -> list[str]:
    """Filter dataset names to those materialized as tables."""
    return [name for name in names if isinstance(DATASETS[name], Table)]


@cache
def upstream(name: str) -> frozenset[str]:
    """Return all direct and transitive dependencies of a dataset, including raw feeds."""
    inputs = DATASETS[name].inputs.split() if name in DATASETS else []
    return frozenset(inputs).union(*map(upstream, inputs))


def with_inputs(names: Iterable[str]) -> list[str]:
    """Return the named datasets and all their upstream datasets, in catalog order."""
    required = {dependency for name in names for dependency in (name, *upstream(name))}
    return [name for name in DATASETS if name in required]


def group_by_dependency_level(names: Iterable[str]) -> list[list[str]]:
    """Group datasets into topological levels, so that each depends only on datasets in earlier levels."""
    pending, levels = list(dict.fromkeys(names)), []
    while pending:
        levels.append([name for name in pending if upstream(name).isdisjoint(pending)])
        pending = [name for name in pending if name not in levels[-1]]
    return levels
