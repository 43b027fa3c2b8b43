import pytest

from creditloom.operators.skew import HOT_KEY_ROWS_SETTING
from creditloom.session import start_session
from creditloom.sources.registry import resolve_release
from creditloom.sources.store import StoredTable
from tests.odd_rows import make_edge_case_tables
from tests.support import Stopped, sample_dir, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to check that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def release(spark):
    return resolve_release(spark, sample_dir("sf0.001"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and lower the hot key threshold to a few rows."""
    settings = {HOT_KEY_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject one failure just before a table's nth upcoming commit, after its data is written."""

    def inject_failure(table_name: str, nth: int = 1) -> None:
        original_commit = StoredTable._commit
        attempts = []

        def failing_commit(table, *args):
            if table.path.endswith(table_name):
                attempts.append(table)
                if len(attempts) == nth:
                    raise Stopped(table_name)
            original_commit(table, *args)

        monkeypatch.setattr(StoredTable, "_commit", failing_commit)

    return inject_failure
