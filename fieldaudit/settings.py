"""Scoring run configuration: enabled features and outlier detector thresholds."""

from __future__ import annotations

import hashlib
import json
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

AUTO = "auto"
BY_SIZE = "by_size"
GPS_DETECTORS = (BY_SIZE, "cof", "lof")

DEFAULT_FEATURES = frozenset(
    {
        "answer_changed",
        "answer_duration",
        "answer_hour_set",
        "answer_removed",
        "answer_selected",
        "first_decimal",
        "first_digit",
        "gps",
        "multi_option_question",
        "number_answered",
        "numeric_response",
        "pause_count",
        "pause_duration",
        "sequence_jump",
        "single_question",
        "time_changed",
        "total_duration",
        "total_elapse",
    }
)
OPTIONAL_FEATURES = frozenset(
    {
        "answer_position",
        "comment_duration",
        "comment_length",
        "comment_set",
        "days_from_start",
        "last_digit",
        "number_unanswered",
        "pause_list",
        "string_length",
        "translation_positions",
    }
)
ALL_FEATURES = DEFAULT_FEATURES | OPTIONAL_FEATURES

# Default fraction of rows that each feature's detector flags as outliers.
DEFAULT_CONTAMINATION = {
    "answer_changed": 0.1,
    "answer_duration": 0.1,
    "answer_hour_set": 0.11,
    "answer_removed": 0.1,
    "answer_selected": 0.1,
    "first_decimal": 0.11,
    "gps": 0.11,
    "sequence_jump": 0.1,
    "total_elapse": 0.11,
}


class SettingsError(ValueError):
    """Raised when a setting is unknown or out of range."""


class Consent(NamedTuple):
    """The question variable and exact answer text that record a respondent's consent."""

    variable: str
    answer: str


@dataclass(frozen=True)
class Settings:
    """Configuration for a scoring run.

    Attributes:
        features: The features to build and score.
        contamination: Per-feature overrides of the default contamination: a fraction or ``"auto"``.
        automatic_contamination: Infer every detector's threshold from its scores.
        consent: Score only the interviews that recorded this answer.
        excluded_scores: Unit and interviewer scores (``s__*``) to exclude from the combined risk.
        gps_detector: GPS outlier detector. ``cof`` or ``lof`` uses that method throughout fieldwork.
            ``by_size`` switches from ``cof`` to ``lof`` when a survey reaches 10,000 locations.
        weigh_by_interviewer: Multiply each unit's risk by its interviewer's weight.
        min_items: A question is assessed only if its item count exceeds this threshold.
        seed: Seed for all random operations.
    """

    features: Collection[str] = DEFAULT_FEATURES
    contamination: Mapping[str, float | str] = field(default_factory=dict)
    automatic_contamination: bool = False
    consent: Consent | None = None
    excluded_scores: Collection[str] = ()
    gps_detector: str = BY_SIZE
    weigh_by_interviewer: bool = True
    min_items: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        validate_names(self.features, ALL_FEATURES, "feature")
        validate_names(
            self.contamination, DEFAULT_CONTAMINATION, "feature with a detector"
        )
        validate_names([self.gps_detector], GPS_DETECTORS, "detector for locations")
        if invalid_names := [
            name for name in self.excluded_scores if not name.startswith("s__")
        ]:
            raise SettingsError(
                f"not a score, whose names begin with s__: {', '.join(invalid_names)}"
            )
        for feature, level in self.contamination.items():
            if level != AUTO and not (isinstance(level, float) and 0 < level <= 0.5):
                raise SettingsError(
                    f"contamination of {feature} must be in (0, 0.5] or {AUTO!r}, not {level!r}"
                )

    def uses(self, *features: str) -> bool:
        """Return whether any of the given features is enabled."""
        return any(feature in self.features for feature in features)

    def contamination_of(self, feature: str) -> float | str:
        """Return the fraction of rows that the feature's detector flags, or ``"auto"``."""
        if self.automatic_contamination:
            return AUTO
        return self.contamination.get(feature, DEFAULT_CONTAMINATION[feature])

    def switch(self, **feature_flags: bool) -> Settings:
        """Return a copy with the given features enabled or disabled, e.g. ``switch(gps=False)``."""
        validate_names(feature_flags, ALL_FEATURES, "feature")
        features = {
            name
            for name in ALL_FEATURES
            if feature_flags.get(name, name in self.features)
        }
        return replace(self, features=frozenset(features))

    def digest(self) -> str:
        """Return a short hash of the settings for change detection."""
        values = vars(self) | {
            "features": sorted(self.features),
            "excluded_scores": sorted(self.excluded_scores),
        }
        return hashlib.sha256(
            json.dumps(values, sort_keys=True, default=dict).encode()
        ).hexdigest()[:12]

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML, where the ``features`` table holds boolean feature flags."""
        values: dict[str, Any] = tomllib.loads(text)
        validate_names(values, cls.__dataclass_fields__, "setting")
        feature_flags = values.pop("features", {})
        if consent := values.pop("consent", None):
            values["consent"] = Consent(consent["variable"], str(consent["answer"]))
        return cls(**values).switch(**feature_flags)


def validate_names(
    names: Collection[str], valid_names: Collection[str], kind: str
) -> None:
    if unknown_names := sorted(set(names) - set(valid_names)):
        raise SettingsError(f"not a {kind}: {', '.join(unknown_names)}")
