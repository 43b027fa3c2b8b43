"""Model releases, which bundle the preprocessing and trees needed to score raw features."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, least, lit

from creditloom.functions.lending import flag
from creditloom.model.features import FEATURES, TEXT_FEATURES
from creditloom.model.preparation import Preparation
from creditloom.model.trees import BoostedTrees

ARTIFACT_KINDS = ("missing_imputer", "rare_imputer", "target_encoder", "model")
MAX_SCORE = 1000


class ReleaseError(ValueError):
    """A release is missing, incomplete or malformed."""


def probability_of_default(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def probability_to_score(prob_default: Column) -> Column:
    """Convert a default probability to a score from 0 to 1000, where higher means lower risk."""
    return MAX_SCORE * (1 - prob_default)


def predicts_default(prob_default: Column) -> Column:
    return flag(prob_default > 0.5)


def score_band(score_col: str = "score") -> Column:
    """Bucket scores into 100-point bands 0 to 9; the maximum score falls in band 9."""
    return least(floor(col(score_col) / 100), lit(9)).cast("int")


@dataclass(frozen=True)
class Release:
    """A model and its preprocessing. ``code`` is the registry ID, or None until saved."""

    preparation: Preparation
    model: BoostedTrees
    code: int | None = None

    def score_prepared(self, prepared_df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``prob_default``, ``score`` and ``predicted`` columns, prefixed with ``prefix``."""
        prob_col = f"{prefix}prob_default"
        return prepared_df.withColumn(
            prob_col, probability_of_default(self.model.margin())
        ).withColumns(
            {
                f"{prefix}score": probability_to_score(col(prob_col)),
                f"{prefix}predicted": predicts_default(col(prob_col)),
            }
        )

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Like ``score_prepared``, but takes and preserves raw features. Requires no shuffle."""
        raw_aliases = {f"_raw_{name}": name for name in self.preparation.features}
        with_raw_df = df.selectExpr(
            "*", *(f"{name} AS {alias}" for alias, name in raw_aliases.items())
        )
        scored_df = self.score_prepared(self.preparation.apply(with_raw_df), prefix)
        return scored_df.drop(*raw_aliases.values()).withColumnsRenamed(raw_aliases)

    def code_column(self) -> Column:
        return lit(self.code).cast("bigint").alias("release_code")

    def to_payloads(self) -> dict[str, str]:
        """Serialize the four artifacts to JSON, keyed by kind."""
        preparation = self.preparation
        return {
            **missing_imputer_payload(preparation.fill_values),
            **rare_imputer_payload(preparation.frequent, preparation.modes),
            **target_encoder_payload(preparation.codes),
            "model": json.dumps(
                {"base_margin": self.model.base_margin, "trees": self.model.trees}
            ),
        }

    @classmethod
    def from_payloads(
        cls, code: int, payloads: Mapping[str, str], features: Sequence[str] = FEATURES
    ) -> "Release":
        """Parse and validate the four artifacts, or raise a ``ReleaseError`` with the cause."""

        def load_artifact(kind: str, parse: Callable):
            if kind not in payloads:
                raise ReleaseError(f"release {code} lacks its {kind}")
            try:
                return parse(json.loads(payloads[kind]))
            except (ValueError, LookupError, TypeError, AttributeError) as exc:
                raise ReleaseError(
                    f"release {code} has a malformed {kind}: {exc!r}"
                ) from exc

        fill_values = load_artifact(
            "missing_imputer", lambda stored: _parse_fill_values(stored, features)
        )
        frequent, modes = load_artifact("rare_imputer", _frequent_and_modes)
        encodings = load_artifact("target_encoder", _codes)
        model = load_artifact("model", lambda stored: _parse_model(stored, features))
        return cls(Preparation(fill_values, frequent, modes, encodings), model, code)


def missing_imputer_payload(fill_values: Mapping) -> dict[str, str]:
    return {"missing_imputer": json.dumps(fill_values)}


def rare_imputer_payload(frequent: Mapping, modes: Mapping) -> dict[str, str]:
    payload = {
        name: {"frequent": frequent[name], "mode": modes[name]}
        for name in TEXT_FEATURES
    }
    return {"rare_imputer": json.dumps(payload)}


def target_encoder_payload(encodings: Mapping) -> dict[str, str]:
    return {"target_encoder": json.dumps(encodings)}


def _require_type(value, expected_type: type):
    if not isinstance(value, expected_type):
        raise TypeError(f"{value!r} is not a {expected_type.__name__}")
    return value


def _parse_text(value) -> str:
    return _require_type(value, str)


def _parse_number(value) -> float:
    if type(value) not in (int, float) or math.isnan(value):
        raise TypeError(f"{value!r} is not a number")
    return float(value)


def _parse_optional_number(value) -> float | None:
    return None if value is None else _parse_number(value)


def _parse_fill_values(stored: dict, features: Sequence[str]) -> dict:
    return {
        name: (
            _parse_text(stored[name])
            if name in TEXT_FEATURES
            else _parse_optional_number(stored[name])
        )
        for name in features
    }


def _frequent_and_modes(stored: dict) -> tuple[dict, dict]:
    frequent = {
        name: [
            _parse_text(value)
            for value in _require_type(stored[name]["frequent"], list)
        ]
        for name in TEXT_FEATURES
    }
    return frequent, {name: _parse_text(stored[name]["mode"]) for name in TEXT_FEATURES}


def _codes(stored: dict) -> dict:
    return {
        name: {
            category: _parse_optional_number(encoding)
            for category, encoding in stored[name].items()
        }
        for name in TEXT_FEATURES
    }


def _parse_model(stored: dict, features: Sequence[str]) -> BoostedTrees:
    model = BoostedTrees(
        _parse_number(stored["base_margin"]), _require_type(stored["trees"], list)
    )
    for tree in model.trees:
        for node in tree:
            _parse_number(node["leaf"] if "leaf" in node else node["threshold"])
    if unknown_features := set(model.features) - set(features):
        raise ValueError(f"splits on unknown features {sorted(unknown_features)}")
    return model
