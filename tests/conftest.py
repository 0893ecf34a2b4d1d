import threading
import uuid

import pytest

from stockloom.runtime import GROUP_LIMIT_SETTING, session_settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    build_local_session,
    collect_records,
    get_sample_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(scope="session")
def sample_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["sample_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_tasks(spark):
    """Treat groups of more than 20 rows as hot keys so that small inputs exercise skew handling."""
    with session_settings(spark, {GROUP_LIMIT_SETTING: 20}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_task_size(request):
    if request.param == "split groups":
        request.getfixturevalue("small_tasks")


@pytest.fixture
def with_losses(spark):
    """Run an action while simulating executor loss by unregistering all map output every 0.3 seconds."""
    sc = spark.sparkContext
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    executor_id = sc.getConf().get("spark.executor.id")

    def count_stage_retries(job_group: str) -> int:
        jobs = map(
            status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group)
        )
        stage_ids = (stage_id for job in jobs if job for stage_id in job.stageIds)
        return sum(
            info.currentAttemptId
            for info in map(status_tracker.getStageInfo, set(stage_ids))
            if info
        )

    def run(action):
        finished = threading.Event()
        job_group = uuid.uuid4().hex

        def remove_map_outputs():
            # Limit the retries, since Spark aborts a stage after four consecutive failed attempts.
            while not finished.wait(0.3) and count_stage_retries(job_group) < 2:
                map_output_tracker.removeOutputsOnExecutor(executor_id)

        fault_injector = threading.Thread(target=remove_map_outputs)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        fault_injector.start()
        try:
            # Losing map output only triggers a retry between two stages, so rerun until that happens.
            for _ in range(20):
                rows = collect_records(action())
                if count_stage_retries(job_group):
                    return rows
            pytest.fail("no stage was ever retried")
        finally:
            finished.set()
            fault_injector.join()
            sc.setLocalProperty("spark.jobGroup.id", None)

    return run
