import pytest

from creditloom.operators.skew import BROADCAST_ROWS_SETTING


@pytest.fixture
def as_on_a_large_corpus(spark, as_on_a_cluster):
    """Disable broadcasting of ID lists and split task input into many small Arrow batches."""
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
