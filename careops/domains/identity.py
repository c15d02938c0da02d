"""Identity resolution between participants and their IDs in two external systems. The feed supplies match scores."""

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import first_match, holds, surrogate_key
from careops.operators.graphs import connected_components, with_group_size
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, summarize
from careops.sources.scratch import materialize

HIGH_CONFIDENCE = 0.9
STRONG_MATCH_THRESHOLD = 0.8
MEDIUM_CONFIDENCE = 0.7


def _confidence_tier(score: str, high: str, medium: str, low: str) -> str:
    return first_match(
        {
            high: f"{score} >= {HIGH_CONFIDENCE}",
            medium: f"{score} >= {MEDIUM_CONFIDENCE}",
        },
        low,
    )


def cleanse_links(staged_df: DataFrame) -> DataFrame:
    """Cleanse the latest identity link for each participant and source system."""
    links = cleanse_latest_records(
        staged_df,
        ["participant_id", "source_system"],
        "identity_link_sk",
        codes="ehr_id platform_id",
    )
    return derive_columns(
        links,
        match_confidence_level=_confidence_tier(
            "match_confidence_score", "HIGH", "MEDIUM", "LOW"
        ),
        is_strong_match_flag=f"match_confidence_score >= {STRONG_MATCH_THRESHOLD}",
        is_cross_system_link_flag="ehr_id IS NOT NULL AND platform_id IS NOT NULL",
    )


def resolution(links: DataFrame) -> DataFrame:
    """Classify each link by match confidence and whether it has an ID in both systems."""
    link_type_conditions = {
        "SINGLE_SYSTEM_RECORD": "NOT is_cross_system_link_flag",
        "STRONG_CROSS_SYSTEM_MATCH": "is_strong_match_flag",
    }
    return derive_columns(
        links.drop(
            "identity_link_sk",
            "raw_id",
            "record_no",
            "source_file",
            "load_month",
            "processed_at",
        ),
        identity_sk=surrogate_key("participant_id", "source_system"),
        identity_link_type=first_match(link_type_conditions, "WEAK_CROSS_SYSTEM_MATCH"),
        is_low_confidence_flag=holds(f"match_confidence_score < {MEDIUM_CONFIDENCE}"),
    )


def cross_system_map(resolved_df: DataFrame) -> DataFrame:
    """Map each participant to one pair of external IDs, taking the maximum of each ID and the score independently."""
    return summarize(
        resolved_df,
        "participant_id",
        unified_identity_sk=surrogate_key("participant_id"),
        ehr_id="max(ehr_id)",
        platform_id="max(platform_id)",
        max_match_confidence_score="max(match_confidence_score)",
        mapping_confidence_level=_confidence_tier(
            "max(match_confidence_score)",
            "HIGH_CONFIDENCE",
            "MEDIUM_CONFIDENCE",
            "LOW_CONFIDENCE",
        ),
        is_cross_system_link_flag="bool_or(is_cross_system_link_flag)",
        is_strong_match_flag=holds("bool_or(is_strong_match_flag)"),
    )


def clusters(links: DataFrame) -> DataFrame:
    """Cluster participants into connected components based on external IDs shared through strong matches.

    Participants sharing an ID each get an edge to the group's minimum participant ID, so the edge count is linear
    rather than quadratic in the group size.
    """
    links = materialize(
        project(
            links.filter("participant_id IS NOT NULL"),
            "participant_id ehr_id platform_id is_strong_match_flag",
        )
    )
    external_ids = (
        "array('ehr:' || nullif(ehr_id, ''), 'platform:' || nullif(platform_id, ''))"
    )
    id_mapping_df = project(
        links.filter("is_strong_match_flag"),
        a="participant_id",
        outside_id=f"explode({external_ids})",
    )
    id_mapping_df = id_mapping_df.filter("outside_id IS NOT NULL")
    shared_ids_df = (
        summarize(id_mapping_df, "outside_id", b="min(a)", last="max(a)")
        .filter("b != last")
        .drop("last")
    )
    components_df = connected_components(
        salted_join(id_mapping_df, shared_ids_df, "outside_id")
    )

    all_nodes_df = (
        project(links, node="participant_id")
        .distinct()
        .join(components_df, "node", "left")
    )
    members_df = project(
        all_nodes_df, participant_id="node", cluster_id="coalesce(component, node)"
    )
    return project(
        with_group_size(members_df, "cluster_id", "cluster_size"),
        "participant_id cluster_id cluster_size",
    )
