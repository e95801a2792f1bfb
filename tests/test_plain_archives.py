"""Archives kept as CSV text: station archives, and single-stream archives without key columns."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ensemble_engine.plans.jobs import archive_station_runs, archive_statistics, import_plain_archives
from ensemble_engine.schemas import INDEX_ARCHIVE_SCHEMA, INDEX_RUN, STATION_ARCHIVES
from ensemble_engine.sources.archives import CSV, read_archive
from tests.payload_builders import grid_hourly, payload, payload_frame

D0 = date(2024, 1, 1)
HEADER = "init_date,forecast_date,lead_time_days,interval_low,interval_high,ensemble_mean,ensemble_variance"


def plain_archive(folder, stream, lines, header=HEADER):
    place = folder / f"stream={stream}"
    place.mkdir(parents=True)
    (place / "archive.csv").write_text("\n".join([header, *lines]) + "\n")


def test_plain_archives_gain_their_keys_once(spark, tmp_path):
    repeated = "2024-01-01,2024-01-02,1,1.0,3.0,2.0,"
    plain_archive(tmp_path / "old", -7, [repeated, repeated])
    plain_archive(tmp_path / "old", 8, ["2024-01-01,2024-01-03,2,0.5,0.5,0.5,0.0"])
    streams = spark.createDataFrame([(-7, " NAO ", "ens"), (8, "nao", "")],
                                    "stream bigint, series_code string, model string")
    for _ in range(2):
        import_plain_archives(spark, str(tmp_path / "old"), streams, str(tmp_path / "new"),
                              INDEX_ARCHIVE_SCHEMA, INDEX_RUN)
    got = sorted(tuple(r) for r in read_archive(spark, str(tmp_path / "new"), INDEX_ARCHIVE_SCHEMA)
                 .withColumn("ensemble_variance", F.coalesce("ensemble_variance", F.lit(-1.0))).collect())
    first = (" NAO ", "ens", D0, D0 + timedelta(days=1), 1, 1.0, 3.0, 2.0, -1.0)
    assert got == [first, first, ("nao", "", D0, D0 + timedelta(days=2), 2, 0.5, 0.5, 0.5, 0.0)]


def test_plain_archive_with_another_header_is_rejected(spark, tmp_path):
    plain_archive(tmp_path / "old", 1, ["2024-01-01,2024-01-02,1,1.0,3.0,2.0,0.1"],
                  HEADER.replace("interval_low,interval_high", "interval_high,interval_low"))
    streams = spark.createDataFrame([(1, "nao", "ens")], "stream bigint, series_code string, model string")
    with pytest.raises(Exception, match="header"):
        import_plain_archives(spark, str(tmp_path / "old"), streams, str(tmp_path / "new"),
                              INDEX_ARCHIVE_SCHEMA, INDEX_RUN)


def test_station_archives_as_csv_take_each_run_once(spark, tmp_path):
    payloads = payload_frame(spark, [payload(1, grid_hourly(D0))])
    paths = {name: str(tmp_path / name) for name in STATION_ARCHIVES}
    assert archive_station_runs(spark, payloads, paths, fmt=CSV).count() == 3
    assert archive_station_runs(spark, payloads, paths, fmt=CSV).count() == 0
    schema = STATION_ARCHIVES["temperature"]
    rows = archive_statistics(read_archive(spark, paths["temperature"], schema, CSV), schema)
    assert rows.count() == 7 * 16
    (low,) = rows.where("lead_time_days = 1 AND statistic = 'daily_max_low'").collect()
    assert (low.site_id, low.model, low.value) == (1, "ens_test", 40.0)
