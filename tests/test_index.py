from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ensemble_engine.plans import index
from ensemble_engine.schemas import INDEX_FEED_SCHEMA
from ensemble_engine.sources.index_feed import clean_index_feed, index_feed_quarantine, read_index_feed

D0 = date(2024, 1, 1)
T0 = datetime(2024, 1, 1, 6)


def row(run, lead, member, value, loaded=T0, series="z500_000001", model="ens_a", valid="auto"):
    vt = run + timedelta(days=lead) if valid == "auto" else valid
    return (series, model, run, vt, lead, member, value, loaded)


def feed(spark, rows):
    return spark.createDataFrame(rows, INDEX_FEED_SCHEMA)


def test_outlook_uses_latest_run_and_leads_one_to_seven(spark):
    rows = [row(D0, l, m, float(l + m)) for l in range(0, 10) for m in range(3)]
    rows += [row(D0 - timedelta(days=1), 1, "e00", 99.0)]
    out = index.index_outlook(feed(spark, rows)).orderBy("lead_time_days").collect()
    assert [r.lead_time_days for r in out] == list(range(1, 8))
    r = out[0]
    assert (r.interval_low, r.interval_high, r.ensemble_mean, r.ensemble_variance) == (1.0, 3.0, 2.0, 1.0)
    assert r.init_date == D0 and r.forecast_date == D0 + timedelta(days=1)


def test_newest_run_without_leads_one_to_seven_gives_nothing(spark):
    rows = [row(D0, 0, "e00", 1.0)] + [row(D0 - timedelta(days=1), l, "e00", 1.0) for l in range(1, 8)]
    assert index.index_outlook(feed(spark, rows)).count() == 0


def test_only_the_first_delivery_counts_and_repeats_count_twice(spark):
    later = T0 + timedelta(hours=5)
    rows = [row(D0, 1, "e00", 1.0), row(D0, 1, "e01", 2.0), row(D0, 1, "e01", 2.0),
            row(D0, 1, "e00", 50.0, loaded=later), row(D0, 2, "e00", 7.0, loaded=later)]
    out = index.index_history(feed(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.interval_low, r.interval_high) == (1.0, 2.0)
    assert r.ensemble_mean == pytest.approx(5 / 3)
    assert r.ensemble_variance == pytest.approx(1 / 3)


def test_nan_null_and_missing_valid_day(spark):
    rows = [row(D0, 1, "e00", 1.0), row(D0, 1, "e01", float("nan")), row(D0, 1, "e02", None),
            row(D0, 1, "e03", 3.0), row(D0, 2, "e00", 5.0, valid=None), row(D0, 3, "e00", None)]
    out = {r.lead_time_days: r for r in index.index_history(feed(spark, rows)).collect()}
    assert set(out) == {1, 3}
    assert (out[1].interval_low, out[1].interval_high, out[1].ensemble_mean) == (1.0, 3.0, 2.0)
    assert out[1].ensemble_variance == pytest.approx(2.0)
    assert (out[3].interval_low, out[3].ensemble_mean, out[3].ensemble_variance) == (None, None, None)


def test_streams_are_separate_and_the_same_code_can_come_from_two_models(spark):
    rows = [row(D0, 1, "e00", 1.0, model="ens_a"), row(D0 + timedelta(days=1), 1, "e00", 2.0, model="ens_b")]
    out = index.index_outlook(feed(spark, rows)).collect()
    assert {(r.model, r.init_date) for r in out} == {("ens_a", D0), ("ens_b", D0 + timedelta(days=1))}


def test_as_of_ignores_rows_landed_later(spark):
    rows = [row(D0, 1, "e00", 1.0), row(D0 + timedelta(days=1), 1, "e00", 2.0, loaded=T0 + timedelta(days=1))]
    out = index.index_outlook_as_of(feed(spark, rows), "2024-01-01 12:00:00").collect()
    assert [r.init_date for r in out] == [D0]


def test_clean_and_quarantine(spark):
    rows = [row(D0, 1, "e00", 1.0), row(D0, 1, "e00", 1.0), row(D0, 2, "e00", float("nan")),
            row(D0, 3, "e00", 1.0, valid=None), row(D0, 4, "e00", 1.0, valid=D0),
            row(D0, -1, "e00", 1.0)]
    clean = clean_index_feed(feed(spark, rows)).collect()
    assert len(clean) == 5 and sum(r.index_value is None for r in clean) == 1
    reasons = sorted(r.reason for r in index_feed_quarantine(feed(spark, rows)).collect())
    assert reasons == ["lead_mismatch", "lead_range", "missing_value", "null_key"]


def test_csv_feed_is_read_by_trimmed_column_names(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w") as f:
        f.write(" lead ,member, index_value ,time,valid_time,model,series_code,loaded_at\n")
        f.write("1,e00,0.5,2024-01-01,2024-01-02,ens_a,z500,2024-01-01 06:00:00\n")
        f.write("1,e01,NaN,2024-01-01,2024-01-02,ens_a,z500,2024-01-01 06:00:00\n")
        f.write("1,e02,1.5,2024-01-01,2024-01-02,ens_a,z500,2024-01-01 06:00:00\n")
    out = index.index_outlook(read_index_feed(spark, path, "csv")).collect()
    assert len(out) == 1 and out[0].ensemble_mean == 1.0 and out[0].interval_low == 0.5


def test_delivery_audit_flags_corrections_not_identical_redeliveries(spark):
    later = T0 + timedelta(days=2)
    same = [row(D0, 1, "e00", 1.0), row(D0, 1, "e00", 1.0, loaded=later), row(D0, 1, "e00", 1.0)]
    fixed = [row(D0 + timedelta(days=1), 1, "e00", 1.0), row(D0 + timedelta(days=1), 1, "e00", 2.0, loaded=later)]
    out = {r.init_date: r for r in index.index_delivery_audit(feed(spark, same + fixed)).collect()}
    a, b = out[D0], out[D0 + timedelta(days=1)]
    assert (a.deliveries, a.rows, a.repeated_rows, a.corrected, a.days_late) == (2, 3, 1, False, 0)
    assert (b.deliveries, b.corrected, b.days_late) == (2, True, -1)


def test_run_gaps(spark):
    rows = [row(D0, 1, "e00", 1.0), row(D0 + timedelta(days=3), 1, "e00", 1.0)]
    out = sorted(r.missing_run for r in index.index_run_gaps(feed(spark, rows)).collect())
    assert out == [D0 + timedelta(days=1), D0 + timedelta(days=2)]
