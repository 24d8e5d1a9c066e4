"""Feature engineering and profiling jobs for the risk models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.numeric import double_array
from claimwright.levels import DEFAULT_LEVELS, Levels
from claimwright.models import knots, moments
from claimwright.operators.discovery import discover_features
from claimwright.operators.drift import compute_feature_drift
from claimwright.operators.features import (
    filter_complete_members,
    is_complete,
    build_labeled_features,
    next_year_features,
    unlabeled_features,
)
from claimwright.operators.outcomes import HIGH_COST_QUANTILE, TARGET, label_members
from claimwright.operators.splits import TEST_SHARE, training_rows, with_split
from claimwright.plans.catalog import job
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_tables
from claimwright.sources.workspace import store
from claimwright.vocabulary import SEED


@job
def member_features(
    spark: SparkSession,
    data_dir: str,
    quantile: float = HIGH_COST_QUANTILE,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Build one row per member with features as of the end of year 1, year-2 cost and the high-cost label."""
    return build_labeled_features(
        *read_tables(spark, data_dir, *CORE_TABLES), quantile, levels
    )


def build_modeling_table(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Return the features and ``label`` for members whose features are all finite."""
    return filter_complete_members(
        member_features(spark, data_dir, levels=levels), levels.features
    )


@job
def feature_vectors(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Assemble an ordered feature vector and label per member, excluding members with missing features."""
    members = build_modeling_table(spark, data_dir, levels)
    return members.select(
        "member_id", double_array(levels.features).alias("features"), "label"
    )


@job
def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split all members into reproducible training and test sets, stratified by the high-cost label."""
    members, claims = read_tables(spark, data_dir, "members", "claims")
    labeled = label_members(members.select("member_id"), claims).select(
        "member_id", F.col(TARGET).alias("label")
    )
    return with_split(labeled, test_share, seed)


@job
def standardize(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Split the modeling table and standardize each feature using the training mean and standard deviation."""
    split_df = with_split(build_modeling_table(spark, data_dir, levels))
    return moments.standardized(
        split_df, moments.compute_moments(training_rows(split_df), levels.features)
    )


@job
def feature_correlations(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Compute pairwise correlations across all features and the label."""
    members = member_features(spark, data_dir, levels=levels).filter(
        is_complete(levels.features)
    )
    return moments.pairwise_correlations(members, [*levels.features, TARGET])


@job
def knot_grid(
    spark: SparkSession,
    data_dir: str,
    n_levels: int = knots.N_LEVELS,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """List each feature's candidate knots: its distinct exact quantiles from 0.1 to 0.9."""
    features = unlabeled_features(
        *read_tables(spark, data_dir, *CORE_TABLES), levels=levels
    )
    members = store(features.filter(is_complete(levels.features)))
    return knots.build_knot_table(
        spark, knots.find_candidate_knots(members, levels.features, n_levels)
    )


@job
def risk_by_knot(
    spark: SparkSession,
    data_dir: str,
    n_levels: int = knots.N_LEVELS,
    levels: Levels = DEFAULT_LEVELS,
) -> DataFrame:
    """Compute the observed high-cost rate on each side of every candidate knot."""
    members = build_modeling_table(spark, data_dir, levels)
    return knots.rates_around_knots(
        members, knots.find_candidate_knots(members, levels.features, n_levels)
    )


@job
def discovered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse features for the plans and service categories found in the data, one row per nonzero value."""
    return discover_features(*read_tables(spark, data_dir, *CORE_TABLES)).values


@job
def discovered_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features of ``discovered_features`` in index order, including all-zero features."""
    return discover_features(*read_tables(spark, data_dir, *CORE_TABLES)).names.orderBy(
        "feature_index"
    )


@job
def feature_drift(
    spark: SparkSession, data_dir: str, levels: Levels = DEFAULT_LEVELS
) -> DataFrame:
    """Measure each feature's drift between the training data and next year's scoring data."""
    inputs = read_tables(spark, data_dir, *CORE_TABLES)
    training_df, scoring_df = (
        build_features(*inputs, levels=levels).filter(is_complete(levels.features))
        for build_features in (unlabeled_features, next_year_features)
    )
    return compute_feature_drift(training_df, scoring_df, levels.features)
