"""Test that an application cleans up its own files in the shared directory and leaves other files untouched."""

import subprocess
import sys
from pathlib import Path

APPLICATION_SCRIPT = """
import sys
from stockloom.runtime import CHECKPOINT_SETTING, build_session, materialize, ship_package

spark = build_session(settings={"spark.master": "local[1]", CHECKPOINT_SETTING: sys.argv[1]})
ship_package(spark)
print(*materialize(spark.range(3)).inputFiles())
"""


def test_intermediate_tables_are_deleted_on_application_exit(tmp_path):
    other_app_file = tmp_path / "stockloom" / "application-other" / "table"
    other_app_file.parent.mkdir(parents=True)
    other_app_file.touch()
    # The JVM inherits the output pipes, so subprocess.run also waits for it to exit.
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert str(tmp_path) in result.stdout, result.stderr
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [other_app_file]
