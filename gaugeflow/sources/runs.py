"""Track collection runs so that an interrupted run resumes with its original start time.

<archive>/runs/open/<work>/<start time>
<archive>/runs/finished/<work>-<start time>-<attempt>
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256
from uuid import uuid4

from gaugeflow.sources.archive import Archive
from gaugeflow.sources.folders import glob, resolve_hadoop_path

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


@contextmanager
def open_run(archive: Archive, work: object, now: datetime) -> Iterator[datetime]:
    """Resume the unfinished run for ``work``, or start one at ``now``, and yield its start time.

    The run is marked as finished only if the block exits without an exception.
    """
    spark = archive.spark
    work_hash = sha256(repr(work).encode()).hexdigest()[:16]
    folder = f"{archive.folder}/runs/open/{work_hash}"
    start_times = [path.rpartition("/")[2] for path in glob(spark, f"{folder}/[0-9]*")]
    start_time = min([*start_times, now.strftime(_TIMESTAMP_FORMAT)])
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{start_time}")
    file_system.create(marker_path).close()
    yield datetime.strptime(start_time, _TIMESTAMP_FORMAT)
    attempt_id = f"{work_hash}-{start_time}-{uuid4().hex}"
    _, finished_path = resolve_hadoop_path(
        spark, f"{archive.folder}/runs/finished/{attempt_id}"
    )
    file_system.mkdirs(finished_path.getParent())
    if not file_system.rename(marker_path.getParent(), finished_path):
        raise OSError(f"Could not mark the run in {folder} as finished")
