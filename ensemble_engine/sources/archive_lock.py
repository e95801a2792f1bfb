"""One writer at a time for an archive of plain files.

A writer holds `<archive>.writing` while it looks for new runs and adds them, so two jobs that
archive the same run leave one copy of it. The file is taken by a rename that fails where it exists,
which HDFS and other file systems with real renames carry out as one step. Whoever finds it taken waits.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Seconds after which a lock counts as left behind by a writer that died, and between looks at it.
EXPIRES_S, LOOK_S = 6 * 3600, 2.0


@contextmanager
def sole_writer(spark: SparkSession, path: str, expires_s: float = EXPIRES_S, look_s: float = LOOK_S) -> Iterator[None]:
    """Hold the archive at `path` for writing. A lock older than `expires_s` is moved aside."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    lock, own = hadoop.Path(f"{path.rstrip('/')}.writing"), uuid.uuid4().hex
    fs = lock.getFileSystem(conf)
    files = hadoop.FileContext.getFileContext(fs.getUri(), conf)
    plain = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)

    def moved(source, target) -> bool:
        try:
            files.rename(fs.makeQualified(source), fs.makeQualified(target), plain)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception) or "FileNotFound" in str(error.java_exception):
                return False
            raise

    mine = lock.suffix(f"-{own}")
    fs.create(mine, False).close()
    while not moved(mine, lock):
        held = fs.globStatus(lock) or []
        if any(time.time() - s.getModificationTime() / 1000 > expires_s for s in held):
            moved(lock, lock.suffix(f"-expired-{own}"))
        else:
            time.sleep(look_s)
        # A lock counts from when it is taken.
        fs.setTimes(mine, int(time.time() * 1000), -1)
    try:
        yield
    finally:
        fs.delete(lock, False)
