"""Access to the registry table, which holds code-to-name lookups and model releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.functions.literals import literal_rows
from creditloom.model.features import FEATURES
from creditloom.model.release import ARTIFACT_KINDS, Release, ReleaseError
from creditloom.sources.schemas import schema_ddl
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table


def with_code_name(
    df: DataFrame, registry: DataFrame, kind: str, code: str, name: str
) -> DataFrame:
    """Replace the ``code`` column with a ``name`` column from the registry (null if unknown)."""
    lookup = (
        registry.filter(col("kind") == kind).select("code", "payload").toDF(code, name)
    )
    return df.join(lookup, code, "left").drop(code)


class ReleaseRegistry:
    """Model releases in a registry table, stored as four small JSON artifacts per release code.

    Release codes are read up front. Artifacts are fetched lazily when a release is loaded.
    """

    def __init__(self, registry: DataFrame, features: Sequence[str] = FEATURES):
        self._features = features
        self._artifacts = registry.filter(col("kind").isin(*ARTIFACT_KINDS))
        models = registry.filter(col("kind") == "model").select("code")
        self.codes = sorted({row.code for row in models.collect()})
        if not self.codes:
            raise ReleaseError("the registry holds no model")

    def load(self, code: int) -> Release:
        payloads = self._artifacts.filter(col("code") == code).select("kind", "payload")
        return Release.from_payloads(code, dict(payloads.collect()), self._features)

    def latest(self) -> Release:
        return self.load(self.codes[-1])

    def previous(self) -> Release:
        if len(self.codes) < 2:
            raise ReleaseError(
                "two complete releases are needed, but the registry holds one"
            )
        return self.load(self.codes[-2])

    def all(self) -> list[Release]:
        return [self.load(code) for code in self.codes]


def read_release_registry(spark: SparkSession, data_dir: str) -> ReleaseRegistry:
    """Read the warehouse's ``registry`` table as a ``ReleaseRegistry``."""
    return ReleaseRegistry(read_table(spark, data_dir, "registry"))


def resolve_release(
    spark: SparkSession, data_dir: str, release: str | int | None = None
) -> Release:
    """Load the model release to use for scoring.

    ``release`` is either a code in the warehouse registry or a directory of releases saved by a
    training job, from which the latest is loaded. Defaults to the warehouse's latest release.
    """
    if release is None:
        return read_release_registry(spark, data_dir).latest()
    if str(release).isdigit():
        return read_release_registry(spark, data_dir).load(int(release))
    return ReleaseRegistry(StoredTable(spark, release).read()).latest()


def build_artifact_rows(
    spark: SparkSession, code: int, payloads: dict[str, str]
) -> DataFrame:
    """Convert JSON artifacts to a DataFrame with the registry schema."""
    rows = [(kind, code, payload) for kind, payload in payloads.items()]
    return literal_rows(spark, rows, schema_ddl("registry"))


def save_release(
    spark: SparkSession, path: str, release: Release, after: int = 0
) -> Release:
    """Append a release to the registry table at ``path`` and return it reloaded from that table.

    All four artifacts are written in one commit. The assigned code is greater than ``after`` and
    all codes previously saved to the table, so the release sorts as newer than any of them.
    """
    table = StoredTable(spark, path)
    code = max(table.facts.get("code", 0), after) + 1
    table.append(build_artifact_rows(spark, code, release.to_payloads()), code=code)
    return ReleaseRegistry(table.read(), release.preparation.features).load(code)
