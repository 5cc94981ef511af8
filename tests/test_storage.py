import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barcast.incremental import BarStore, FeatureStore
from barcast.models import saved
from barcast.models.store import load_release, load_threshold, save_threshold
from barcast.models.tracking import RunLog
from barcast.plans import (
    experiments,
    features,
    features_sql,
    ingest,
    ingest_sql,
    serving,
)
from barcast.sources import files, stored
from barcast.sources.schemas import (
    BAR_FEED,
    DAILY_BARS,
    MODEL_TREES,
    SAVED_MODELS,
    TableSpec,
)
from barcast.sources.scratch import get_scratch_dir, materialize, staged
from barcast.sources.stored import StoredTable
from barcast.sources.tables import read_table
from barcast.sources.versions import VersionedFolder
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    create_table_df,
    rows_scanned,
    run_sql,
    make_daily_bars,
    write_tables,
)

PAIRS = TableSpec("pairs", "id int, text string", ("id",))


@pytest.mark.parametrize(("check_every", "parts"), [(1, 1), (2, 2), (16, 4)])
def test_merge_inserts_updates_and_deletes_by_key(spark, tmp_path, check_every, parts):
    table = StoredTable(spark, str(tmp_path), PAIRS, check_every=check_every)
    batches = [
        [(1, "a"), (2, "b")],
        [(2, "B"), (3, "c")],
        [(1, None), (3, None)],
        [(3, "C")],
    ]
    snapshots = []
    for rows in batches:
        table.merge(
            create_table_df(spark, PAIRS, rows), delete_where=F.col("text").isNull()
        )
        snapshots.append(table.read())
    assert len(table.parts()) == parts
    assert sorted(table.read().collect()) == [(2, "B"), (3, "C")]
    assert sorted(snapshots[1].collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert table.replace(create_table_df(spark, PAIRS, [(9, "z")])).collect() == [
        (9, "z")
    ]


def test_small_merge_does_not_rewrite_large_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), PAIRS, check_every=1)
    table.merge(
        spark.range(5000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
    )
    table.merge(create_table_df(spark, PAIRS, [(1, "changed")]))
    assert list(table.parts()) == [0, 1]
    table.compact()
    assert list(table.parts()) == [1] and table.read().filter("id = 1").collect() == [
        (1, "changed")
    ]


def test_small_merges_trigger_compaction_at_max_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGES", 2)
    table = StoredTable(spark, str(tmp_path), PAIRS, check_every=1)
    table.merge(
        spark.range(5000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
    )
    table.merge(create_table_df(spark, PAIRS, [(1, "first")]))
    assert table.read_with_superseded().filter("id = 1").count() == 2
    table.merge(create_table_df(spark, PAIRS, [(1, "second")]))
    assert table.read_with_superseded().filter("id = 1").collect() == [(1, "second")]


def test_merge_on_read_pushes_down_changed_date_range(spark, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path), DAILY_BARS)
    table.merge(
        create_table_df(
            spark,
            DAILY_BARS,
            make_daily_bars("A", [1.0] * 4) + make_daily_bars("B", [2.0] * 4),
        )
    )
    table.merge(create_table_df(spark, DAILY_BARS, []))
    assert table.read().count() == 8
    table.merge(
        create_table_df(
            spark, DAILY_BARS, make_daily_bars("A", [5.0, 6.0], date(2024, 1, 2))
        )
    )
    merged_df = table.read()
    assert [row.close_price for row in sorted(merged_df.collect())] == [
        1,
        5,
        6,
        1,
        2,
        2,
        2,
        2,
    ]
    merged_df.explain("formatted")
    assert "GreaterThanOrEqual(bar_date,2024-01-02)" in capsys.readouterr().out


def test_merge_is_idempotent_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), TableSpec("log", PAIRS.ddl))
    for version in (0, 1, 1):
        table.merge(create_table_df(spark, PAIRS, [(1, "same")]), version)
    assert table.read().count() == 2


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(RuntimeError), versions.publish() as path:
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped before the end")
    with pytest.raises(FileNotFoundError):
        versions.latest()


def test_threshold_round_trips_exactly_and_is_overwritten(spark, tmp_path):
    for threshold in (0.1 + 0.2, 5e-324, None):
        save_threshold(spark, str(tmp_path), threshold)
        assert load_threshold(spark, str(tmp_path)) == threshold


def test_labelling_requires_saved_threshold(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        features.label_with_saved_threshold(spark, odd_dir, model_dir=str(tmp_path))
    save_threshold(spark, str(tmp_path), None)
    with pytest.raises(ValueError, match="threshold is null"):
        features.label_with_saved_threshold(spark, odd_dir, model_dir=str(tmp_path))


def test_materialize_writes_to_session_scratch_dir(spark):
    [path] = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert get_scratch_dir(spark).removeprefix("file:") in path


def test_staged_cleans_up_files_on_exit(spark):
    with staged(spark.range(0, 3, 1, 1)) as staged_df:
        [path] = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not files.exists(spark, path) and files.exists(spark, get_scratch_dir(spark))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_missing_bar_column_raises(spark, tmp_path):
    spec_without_volume = TableSpec(
        DAILY_BARS.name, DAILY_BARS.ddl.replace("volume double, ", "")
    )
    with pytest.raises(ValueError, match="lacks the columns volume"):
        features.feature_table(spark, write_tables(tmp_path, {spec_without_volume: []}))


@pytest.mark.parametrize(
    ("table", "keep", "message"),
    [
        (SAVED_MODELS, lambda row: row[0] == "regressor", "one saved classifier"),
        (MODEL_TREES, lambda row: row[0] == "classifier", "one saved regressor"),
        (MODEL_TREES, lambda row: row[1] != 3, "missing or repeated"),
    ],
)
def test_serving_rejects_incomplete_tree_tables(
    spark, odd_dir, tmp_path, table, keep, message
):
    models = odd_tables.models()
    model_dir = write_tables(
        tmp_path, models | {table: list(filter(keep, models[table]))}
    )
    with pytest.raises(ValueError, match=message):
        serving.forecast(spark, odd_dir, model_dir=model_dir)


def test_serving_rejects_missing_or_oversized_trees(
    spark, odd_dir, tmp_path, monkeypatch
):
    metadata_only_dir = write_tables(
        tmp_path, {SAVED_MODELS: odd_tables.models()[SAVED_MODELS]}
    )
    with pytest.raises(FileNotFoundError, match="model_trees"):
        load_release(spark, metadata_only_dir)
    monkeypatch.setattr(saved, "MAX_STORED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        load_release(spark, odd_dir)


def test_serving_rejects_incomplete_model_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="volatility_threshold"):
        load_release(spark, str(tmp_path))
    save_threshold(spark, str(tmp_path), 0.05)
    with pytest.raises(FileNotFoundError, match="regressor"):
        load_release(spark, str(tmp_path))


def test_out_of_order_download_does_not_overwrite_newer_bar(spark, tmp_path):
    bar_date = date(2024, 1, 1)
    store = BarStore(spark, str(tmp_path))
    store.seed(
        create_table_df(spark, DAILY_BARS, make_daily_bars("A", [5.0], bar_date))
    )
    merge_results = []
    for feed_id, (fetch_day, close) in enumerate([(9, 5.0), (3, 4.0), (9, 6.0)]):
        feed_row = (
            feed_id,
            0,
            datetime(2024, 1, fetch_day),
            *make_daily_bars("A", [close], bar_date)[0],
        )
        store.merge(create_table_df(spark, BAR_FEED, [feed_row]))
        merge_results += store.table.read().select("close_price", "action").collect()
    assert merge_results == [(5.0, "kept"), (5.0, "kept"), (6.0, "updated")]


def test_refresh_inserts_updates_and_deletes_only_changed_rows(spark, tmp_path):
    closes = [100.0 + day % 3 for day in range(20)]
    bar_store = BarStore(spark, str(tmp_path))
    feature_store = FeatureStore(spark, str(tmp_path), bar_store, threshold=0.01)
    bar_store.seed(
        create_table_df(
            spark,
            DAILY_BARS,
            make_daily_bars("A", closes) + make_daily_bars("B", closes),
        )
    )
    feature_store.refresh()
    feed_rows = [
        (0, 0, datetime(2024, 2, 1), "A", date(2024, 1, 19), 50.0, None, 1.0, 1.0, 1.0),
        (1, 0, datetime(2024, 2, 1), "A", date(2024, 1, 21), 99.0, 1.0, 1.0, 1.0, 1.0),
    ]
    bar_store.merge(create_table_df(spark, BAR_FEED, feed_rows))
    feature_store.refresh()

    rows = (
        feature_store.table.read().filter("ticker = 'A'").orderBy("bar_date").collect()
    )
    assert [row.bar_date.day for row in rows] == [16, 17, 18, 20, 21]
    assert [row.bar_date.day for row in rows if row.is_new] == [21]
    assert rows[3].simple_return == pytest.approx(closes[19] / 50 - 1)
    written_df = spark.read.parquet(feature_store.table.parts()[1])
    assert sorted((row.ticker, row.bar_date.day) for row in written_df.collect()) == [
        ("A", day) for day in (19, 20, 21)
    ]
    with pytest.raises(ValueError, match="another threshold"):
        FeatureStore(spark, str(tmp_path), bar_store, threshold=0.02)


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3])
def test_interrupted_refresh_recovers_on_rerun(
    spark, odd_dir, tmp_path, monkeypatch, writes_before_stop
):
    allowed_writes = iter(range(writes_before_stop))
    original_touch = files.touch

    def failing_touch(session, path):
        if next(allowed_writes, None) is None:
            raise RuntimeError("stopped")
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "touch", failing_touch)
        features.refresh_feature_table(spark, odd_dir, output_dir=str(tmp_path))
    recovered_df = features.refresh_feature_table(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        recovered_df.toArrow(), run_sql(odd_dir, features_sql.REFRESHED_FEATURES)
    )


def test_upsert_bars_is_idempotent(spark, odd_dir, tmp_path):
    ingest.upsert_bars(spark, odd_dir, str(tmp_path))
    rerun_df = ingest.upsert_bars(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df.toArrow(), run_sql(odd_dir, ingest_sql.MERGED_BARS))


def test_feed_is_partitioned_into_accepted_and_quarantined_rows(
    spark, odd_dir, tmp_path
):
    validated_df = ingest.validate_feed(spark, odd_dir, str(tmp_path))
    version_dir = VersionedFolder(spark, f"{tmp_path}/checked_feed").latest()
    accepted_df = spark.read.parquet(f"{version_dir}/outcome=accepted")
    quarantined_df = spark.read.parquet(f"{version_dir}/outcome=quarantine")
    assert accepted_df.count() == validated_df.filter("verdict = 'ok'").count() > 0
    assert quarantined_df.count() == validated_df.filter("verdict <> 'ok'").count() > 0
    assert set(BAR_FEED.columns) < set(quarantined_df.columns)


def test_logging_same_runs_again_writes_no_rows(spark, odd_dir, tmp_path):
    first_result = experiments.run_log(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        experiments.run_log(spark, odd_dir, str(tmp_path)).toArrow(), first_result
    )
    written_df = spark.read.parquet(*map(str, Path(tmp_path).rglob("*.parquet")))
    assert written_df.count() == first_result.num_rows
    assert sorted(
        r.run_id for r in RunLog(spark, str(tmp_path)).read("A/B").collect()
    ) == [1, 4]


def test_merge_and_refresh_prune_unaffected_month_partitions(
    spark, tmp_path, monkeypatch
):
    history = make_daily_bars(
        "A", [100.0 + n % 9 for n in range(1100)], date(2023, 1, 1)
    )
    changes = [
        *make_daily_bars("A", [50.0], date(2023, 3, 20)),
        *make_daily_bars("A", [70.0], date(2026, 1, 5)),
    ]
    bar_store = BarStore(spark, str(tmp_path))
    feature_store = FeatureStore(spark, str(tmp_path), bar_store, 0.05)
    bar_store.seed(create_table_df(spark, DAILY_BARS, history))
    feature_store.refresh()

    requested_months = []
    original_read = StoredTable.read

    def spy_read(table, months=None):
        requested_months.append(months)
        return original_read(table, months)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    bar_store.merge(
        create_table_df(
            spark, BAR_FEED, [(n, 0, datetime(2026, 2, 1), *changes[n]) for n in (0, 1)]
        )
    )
    assert requested_months == [[202303, 202601]]
    feature_store.refresh()
    assert requested_months[-2:] == [[202302, 202303, 202304, 202512, 202601]] * 2
    assert spark.read.parquet(feature_store.table.parts()[1]).count() == 16 + 1

    plan = bar_store.table.read()._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(
        r"(?s)Join LeftAnti.*Filter [^\n]*year_month#\d+ IN \(202303,202601\)", plan
    )
    assert bar_store.table.read().filter("close_price < 100").count() == 2


def test_merge_scans_feed_once(spark, tmp_path):
    bars = make_daily_bars("A", [100.0] * 5)
    feed_rows = [(n, 0, datetime(2024, 2, 1), *bars[n % 5]) for n in range(1000)]
    feed_df = read_table(
        spark, write_tables(tmp_path / "data", {BAR_FEED: feed_rows}), BAR_FEED
    )
    store = BarStore(spark, str(tmp_path))
    with rows_scanned(spark) as scan_row_counts:
        store.merge(feed_df)
    assert scan_row_counts.count(len(feed_rows)) == 1
    assert sorted(row.feed_id for row in store.table.read().collect()) == list(
        range(995, 1000)
    )


def test_bar_with_multiple_versions_counts_once_in_lookback_window(spark, tmp_path):
    date_ranges = [
        (date(2024, 1, 1), 31),
        (date(2024, 2, 22), 8),
        (date(2024, 3, 1), 20),
    ]
    bars = [
        bar
        for start, days in date_ranges
        for bar in make_daily_bars("A", range(100, 100 + days), start)
    ]
    bars += [("A", date(2024, 2, day), *[None] * 5) for day in range(1, 21)]
    bars += make_daily_bars(None, [1.0, 2.0]) + bars[:3]
    # February's eight bars are redelivered unchanged, which stores a second version of each.
    incoming_bars = make_daily_bars("A", [50.0], date(2024, 1, 31)) + bars[31:39]
    feed_rows = [
        (n, 0, datetime(2024, 4, 1), *bar) for n, bar in enumerate(incoming_bars)
    ] * 2
    tables = {DAILY_BARS: bars, BAR_FEED: feed_rows} | odd_tables.models()
    data_dir = write_tables(tmp_path, tables)
    refreshed_df = features.refresh_feature_table(spark, data_dir)
    assert_same_rows(
        refreshed_df.toArrow(), run_sql(data_dir, features_sql.REFRESHED_FEATURES)
    )
