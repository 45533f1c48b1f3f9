import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_tables
from tests.support import collect_rows, write_tables
from tillroll.jobs import find_jobs
from tillroll.session import build_session, overridden


class JobRun(NamedTuple):
    job: str
    data_dir: str
    output_dir: str
    rows: list[dict]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset so that time-zone-dependent results fail their tests.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory):
    """Return input directories by name: two realistic datasets and one dominated by edge cases, ties and hot keys."""
    return {
        "realistic": str(data_root / "sf0.01"),
        "large": str(data_root / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
    }


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="session")
def started_runs(request, spark, datasets, tmp_path_factory):
    """Submit the jobs that the selected tests request through ``parametrize_jobs``.

    Four run concurrently, since each uses about one core.
    """
    jobs = find_jobs()
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(name, dataset):
        output_dir = f"{output_root}/{name}-{dataset}"
        options = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(jobs[name]).parameters
            else {}
        )
        result = jobs[name](spark.newSession(), datasets[dataset], **options)
        return JobRun(name, datasets[dataset], output_dir, collect_rows(result))

    selected_cases = dict.fromkeys(
        test.callspec.params["run"]
        for test in request.session.items
        if "run" in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs):
    return started_runs[request.param].result()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions, as large inputs would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test so a job's intermediate query plans can be inspected."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return written_dfs
