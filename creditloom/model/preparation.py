"""Preprocess raw features into numeric model inputs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from creditloom.functions.banks import normalize_bank_name
from creditloom.functions.literals import literal_map
from creditloom.model.features import TEXT_FEATURES, known_value

RARE = "rare"


def clean_text(df: DataFrame) -> DataFrame:
    """Uppercase the bank name and email domain, and normalize the names of major banks."""
    upper_df = df.withColumns(
        {name: upper(name) for name in ("bank_name", "email_domain")}
    )
    return upper_df.withColumn("bank_name", normalize_bank_name(col("bank_name")))


@dataclass(frozen=True)
class Preparation:
    """Fitted fill values, frequent categories, modes and target encodings, all keyed by feature.

    These few dozen values are embedded in the query plan as literals, so preprocessing needs no
    join. Methods that return a column assume ``clean_text`` has already been applied.
    """

    fill_values: dict[str, float | str | None]
    frequent: dict[str, list[str]]
    modes: dict[str, str]
    codes: dict[str, dict[str, float]]

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.fill_values)

    def filled(self, feature: str) -> Column:
        return coalesce(known_value(feature), lit(self.fill_values[feature]))

    def is_rare(self, feature: str) -> Column:
        return ~self.filled(feature).isin(self.frequent[feature])

    def category(self, feature: str, replacement: str = RARE) -> Column:
        """Return a text feature's imputed value if it is frequent, otherwise ``replacement``."""
        frequent_map = literal_map(
            {value: value for value in self.frequent[feature]}, "string"
        )
        return coalesce(frequent_map[self.filled(feature)], lit(replacement))

    def prepared(self, feature: str) -> Column:
        """Return a feature's numeric model input, or null for a category with no encoding."""
        if feature in TEXT_FEATURES:
            return literal_map(self.codes[feature], "double")[self.category(feature)]
        return self.filled(feature)

    @cached_property
    def prepared_columns(self) -> dict[str, Column]:
        return {name: self.prepared(name) for name in self.features}

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the raw features with their preprocessed values."""
        return clean_text(df).withColumns(self.prepared_columns)

    def prepared_when_missing(self, feature: str) -> float | None:
        """Return the model input used when the feature is missing."""
        value = self.fill_values[feature]
        if feature in TEXT_FEATURES:
            return self.codes[feature].get(
                value if value in self.frequent[feature] else RARE
            )
        return value
