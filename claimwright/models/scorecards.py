"""Score members with hinge models stored as a table with one row per term.

Small term tables are compiled into column expressions, so scoring requires no shuffle. Tables with more than
``MAX_COMPILED_TERMS`` rows stay distributed and are joined to the members' feature values instead.
A term's feature is considered unknown if it is not in ``names``.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimwright.functions.numeric import (
    constant_array,
    double_array,
    hinge,
    predicted_class,
    probability,
)
from claimwright.operators.features import FEATURES
from claimwright.operators.joins import lookup_join
from claimwright.sources.workspace import materialize

INTERCEPT = "intercept"
MAX_COMPILED_TERMS = 100
N_REASONS = 3


def hinge_values(
    features: DataFrame, terms: DataFrame, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return an array of hinge values, ordered by ``term_id``, for each member and model.

    Models without hinge terms are omitted. A value is null if its feature is missing or unknown.
    """
    hinge_terms = terms.filter(F.col("feature") != INTERCEPT)
    if models := _collect_compilable_models(hinge_terms):
        values = {
            model: F.array(*(_term_value(term, names) for term in rows))
            for model, rows in models.items()
        }
        return _unpivot_models(features, ["member_id"], values, "hinge_values")
    sorted_terms = F.sort_array(F.collect_list(F.struct("term_id", "value")))
    joined = _join_term_values(features, ["member_id"], hinge_terms, names)
    return joined.groupBy("model", "member_id").agg(
        sorted_terms["value"].alias("hinge_values")
    )


def apply_scorecards(
    features: DataFrame,
    terms: DataFrame,
    keep: Sequence[str] = ("member_id",),
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute ``score`` and ``predicted`` for each member and model.

    Both are null if any feature used by the model is missing or unknown.
    """
    if models := _collect_compilable_models(terms):
        logits = {
            model: sum(term.weight * _term_value(term, names) for term in rows)
            for model, rows in models.items()
        }
        log_odds = _unpivot_models(features, keep, logits, "log_odds")
    else:
        logit = F.when(
            F.count("value") == F.count("*"), F.sum(F.col("weight") * F.col("value"))
        )
        log_odds = (
            _join_term_values(features, keep, terms, names)
            .groupBy("model", *keep)
            .agg(logit.alias("log_odds"))
        )
    scores = log_odds.select(
        "model", *keep, probability(F.col("log_odds")).alias("score")
    )
    return scores.withColumn("predicted", predicted_class(F.col("score")))


def top_reasons(
    features: DataFrame,
    terms: DataFrame,
    n_reasons: int = N_REASONS,
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the top features by positive log-odds contribution for each model and predicted high-cost member."""
    flagged = apply_scorecards(features, terms, features.columns, names).filter(
        F.col("predicted") == 1
    )
    hinge_terms = terms.filter(F.col("feature") != INTERCEPT)
    rank_window = Window.partitionBy("model", "member_id").orderBy(
        F.desc("log_odds"), "slot"
    )
    return (
        _join_term_values(
            materialize(flagged), ["model", "member_id", "score"], hinge_terms, names
        )
        .groupBy("model", "member_id", "score", "slot", "feature", "x")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("log_odds"))
        .filter(F.col("log_odds") > 0)
        .withColumn("reason_no", F.row_number().over(rank_window))
        .filter(F.col("reason_no") <= n_reasons)
        .select(
            "model",
            "member_id",
            "score",
            "reason_no",
            "feature",
            F.col("x").alias("feature_value"),
            "log_odds",
        )
    )


def _collect_compilable_models(terms: DataFrame) -> dict[str, list[Row]]:
    """Collect terms by model in ``term_id`` order, or return an empty dict if there are too many to compile."""
    rows = terms.limit(MAX_COMPILED_TERMS + 1).collect()
    terms_by_model = defaultdict(list)
    if len(rows) <= MAX_COMPILED_TERMS:
        for term in sorted(rows, key=lambda row: row.term_id):
            terms_by_model[term.model].append(term)
    return terms_by_model


def _term_value(term: Row, names: Sequence[str]) -> Column:
    if term.feature in names:
        return hinge(F.col(term.feature).cast("double"), term.knot, term.direction)
    return F.lit(1.0 if term.feature == INTERCEPT else None).cast("double")


def _unpivot_models(
    features: DataFrame, keep: Sequence[str], values: dict[str, Column], name: str
) -> DataFrame:
    structs = (
        F.struct(F.lit(model).alias("model"), value.alias(name))
        for model, value in values.items()
    )
    return features.select(*keep, F.inline(F.array(*structs))).select(
        "model", *keep, name
    )


def _join_term_values(
    features: DataFrame, keep: Sequence[str], terms: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return one row per member and term, with the feature value ``x`` and the term's ``value``.

    If ``keep`` includes ``model``, it is added to the join keys so each row matches only that model's terms.
    Intercepts and terms with unknown features join to slot 0, which holds a null placeholder.
    """
    feature_values = F.array_prepend(double_array(names), F.lit(None).cast("double"))
    exploded_features = features.select(
        *keep, F.posexplode(feature_values).alias("slot", "x")
    )
    slot = F.array_position(constant_array(names, "string"), F.col("feature")).cast(
        "int"
    )
    value = F.when(F.col("feature") == INTERCEPT, 1.0).otherwise(
        hinge(F.col("x"), F.col("knot"), F.col("direction"))
    )
    join_keys = ["model", "slot"] if "model" in keep else ["slot"]
    return lookup_join(
        exploded_features, terms.withColumn("slot", slot), join_keys
    ).withColumn("value", value)
