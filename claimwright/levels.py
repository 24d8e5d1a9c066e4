"""Categorical levels (plans and service categories) used by the risk models, and the features derived from them."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from claimwright.vocabulary import (
    AREA_INDICES,
    CONDITION_FLAGS,
    PLAN_TYPES,
    SERVICE_CATEGORIES,
)

PLAN_PREFIX, CATEGORY_PREFIX = "plan_", "y1_paid_"

# Utilization metrics that come before and after the per-category spend in the feature order.
TOTAL_METRICS = ("total_paid", "claim_count", "avg_claim", "max_claim")
EVENT_METRICS = ("er_visits", "ip_admits")

# Characters with special meaning in Spark column names, plus the escape character itself.
_SPECIAL_CHARS_PATTERN = re.compile(r"[.`$%]")

# Spark column names are case-insensitive, so colliding names are suffixed with this separator and a number.
_COLLISION_SEPARATOR = "%#"


@dataclass(frozen=True)
class Levels:
    """Levels to encode, in order: one indicator feature per plan and one spend feature per category.

    Names are matched exactly. Members of unlisted plans have all indicators set to 0, and lines in unlisted categories
    count only toward the totals. Any string is a valid name, and names that differ only in case get separate columns.
    """

    plans: Sequence[str] = PLAN_TYPES
    categories: Sequence[str] = SERVICE_CATEGORIES

    def __post_init__(self):
        for names in (self.plans, self.categories):
            if len(set(names)) < len(names):
                raise ValueError(f"a plan or category is listed twice in {list(names)}")

    @classmethod
    def of_features(cls, features: Sequence[str]) -> Self:
        """Recover the levels from a list of feature names, such as those of a saved model."""

        def extract_levels(prefix: str) -> tuple[str, ...]:
            return tuple(
                display_name(name).removeprefix(prefix)
                for name in features
                if name.startswith(prefix)
            )

        return cls(extract_levels(PLAN_PREFIX), extract_levels(CATEGORY_PREFIX))

    @property
    def plan_features(self) -> tuple[str, ...]:
        return _feature_names(PLAN_PREFIX, self.plans)

    @property
    def category_features(self) -> tuple[str, ...]:
        return _feature_names(CATEGORY_PREFIX, self.categories)

    @property
    def usage_features(self) -> tuple[str, ...]:
        """The utilization features derived from claims."""
        totals, events = (
            [f"y1_{metric}" for metric in metrics]
            for metrics in (TOTAL_METRICS, EVENT_METRICS)
        )
        return (*totals, *self.category_features, *events)

    @property
    def features(self) -> tuple[str, ...]:
        """The model input features. Order matters because reports refer to features by index."""
        return (
            "age",
            "months_enrolled_y1",
            *CONDITION_FLAGS,
            *self.usage_features,
            *AREA_INDICES,
            "condition_count",
            "sex_f",
            *self.plan_features,
        )

    def features_without(self, *excluded: str) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in excluded)


def display_name(feature: str) -> str:
    """Return the feature name used in reports, unescaped and without any collision suffix."""
    return unquote(feature.partition(_COLLISION_SEPARATOR)[0])


def _feature_names(prefix: str, levels: Sequence[str]) -> tuple[str, ...]:
    """Build a unique, escaped column name for each level.

    For example, 'Gold 2.0' becomes ``plan_Gold 2%2E0``, and 'hmo' becomes ``plan_hmo%#2`` if 'HMO' is also present.
    Standard levels always keep their unsuffixed names because saved models depend on them.
    """
    names, name_counts = {}, Counter()
    for level in sorted(
        levels, key=lambda level: level not in (*PLAN_TYPES, *SERVICE_CATEGORIES)
    ):
        name = prefix + _SPECIAL_CHARS_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", level
        )
        normalized = name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")
        name_counts[normalized] += 1
        names[level] = (
            name
            if name_counts[normalized] == 1
            else f"{name}{_COLLISION_SEPARATOR}{name_counts[normalized]}"
        )
    return tuple(names[level] for level in levels)


DEFAULT_LEVELS = Levels()
