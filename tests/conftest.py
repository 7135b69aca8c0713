import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from footfall.session import build_session
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so runtime is dominated by code compilation and file creation.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("footfall-tests", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


class Plans(list):
    """A list of physical plan strings."""

    def add(self, df):
        self.append(df._jdf.queryExecution().executedPlan().toString())

    def naming(self, *operators):
        """Return the given operators that appear in at least one plan."""
        return [
            operator for operator in operators if any(operator in plan for plan in self)
        ]


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every Parquet write in a test, including staged intermediate results."""
    captured_plans = Plans()
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans.add(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that counts the rows shuffled since its previous call, or since the test began."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id():
        marker_df = spark.range(0, 1, numPartitions=1)
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := uuid.uuid4().hex
        )
        marker_df.collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return (
            max(tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group)).stageIds) + 1
        )

    def count_shuffled_rows():
        stage_boundaries.append(get_next_stage_id())
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in range(*stage_boundaries[-2:])
        )

    stage_boundaries = [get_next_stage_id()]
    return count_shuffled_rows
