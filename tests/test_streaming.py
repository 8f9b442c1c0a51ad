"""Streams give the same result however the input is batched and wherever they are stopped."""

from __future__ import annotations

import itertools
import os
import posixpath
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from halfstar.operators.frames import create_small_df
from halfstar.plans.common_sql import STANDARD_ORDER
from halfstar.plans.modelling import refit_with_feed
from halfstar.session import map_concurrently
from halfstar.streaming import activity, ingest, modelling, results_sql, runner, sinks
from halfstar.streaming.runner import Intake
from halfstar.streaming.sinks import AppendTable, KeyedTable
from tests import brute_force, inputs
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows

FEED_STREAMS = {
    ingest.stream_prepare_feed: results_sql.PREPARED_FEED,
    activity.stream_current_movie_means: results_sql.CURRENT_MOVIE_MEANS,
    activity.stream_trending_movies: results_sql.TRENDING_MOVIES,
    activity.stream_rating_sessions: results_sql.RATING_SESSIONS,
    activity.stream_late_ratings: results_sql.LATE_RATINGS,
    modelling.stream_movie_effects: results_sql.MOVIE_EFFECTS,
    modelling.stream_daily_rmse: results_sql.DAILY_RMSE,
}
MICRO_BATCHES = [
    inputs.make_edge_case_tables()["rating_feed"][part::3] for part in range(3)
]


def run_and_die_in_second_batch(stream, handle, checkpoint, intake, **options):
    """Stop at the worst moment: the batch's output is written, but Spark has not recorded that."""

    def handle_then_die(batch, batch_id):
        handle(batch, batch_id)
        if batch_id >= 1:
            raise InterruptedError

    runner.run_stream(stream, handle_then_die, checkpoint, intake, **options)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, root):
    """Each stream's result after three deliveries, with a crash during the second."""
    jobs = [*FEED_STREAMS, modelling.stream_online_model]
    (root / "inbox").mkdir()

    def run(job):
        return job(
            spark,
            odd_dir,
            f"{root}/out",
            Intake(files_per_batch=1, inbox=f"{root}/inbox"),
        )

    def crash(job):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run(job)

    def deliver(number, action):
        pq.write_table(
            inputs.make_arrow_table("rating_feed", MICRO_BATCHES[number]),
            root / "inbox" / f"{number}.parquet",
        )
        return map_concurrently(spark, action, jobs)

    deliver(0, run)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "MAX_LAYERS", 2)
        for module in (activity, ingest, modelling):
            patch.setattr(module, "run_stream", run_and_die_in_second_batch)
        deliver(1, crash)
    return deliver(2, run)


@pytest.mark.parametrize("job", FEED_STREAMS)
def test_a_resumed_stream_counts_each_message_once(resumed, odd_dir, job):
    assert_matches_sql(resumed[job], odd_dir, FEED_STREAMS[job])


def test_invalid_and_late_messages_are_set_aside_once(spark, resumed, root):
    def message_ids(table):
        return collect_sorted_rows(
            AppendTable(spark, f"{root}/out/{table}", "message_id BIGINT").read()
        )

    assert message_ids("quarantine/messages") == [(n,) for n in range(300, 310)]
    late = message_ids("late_messages")
    assert (
        len(late)
        == len(set(late))
        == resumed[activity.stream_late_ratings].agg(F.sum("n_late")).first()[0]
    )


def test_the_online_model_predicts_each_batch_before_it_learns_from_it(
    resumed, odd_dir
):
    past = brute_force.history(odd_dir)
    feed = brute_force.feed(odd_dir)
    mu, totals = past.rating.mean(), {}

    def effect(rows, column):
        return rows[column].map(totals[column]["sum"] / (totals[column]["size"] + 5))

    def learn(rows):
        residual = rows.rating - mu
        for column in STANDARD_ORDER:
            amounts = residual.groupby(rows[column]).agg(["sum", "size"])
            totals[column] = (
                pd.concat([totals.get(column), amounts]).groupby(level=0).sum()
            )
            residual = residual - effect(rows, column)

    found = (
        resumed[modelling.stream_online_model]
        .toPandas()
        .set_index("message_id")
        .sort_index()
    )
    assert found.index.equals(feed.index) and found.batch_id.nunique() == len(
        MICRO_BATCHES
    )
    learn(past)
    for _, batch in found.groupby("batch_id"):
        rows = feed.loc[batch.index]
        assert np.allclose(
            batch.prediction,
            mu + sum(effect(rows, column) for column in STANDARD_ORDER).fillna(0),
        )
        learn(rows)


def test_starting_a_stream_leaves_the_session_settings_alone(spark, resumed):
    assert [spark.conf.get(name, None) for name in runner.STATE_STORE_DEFAULTS] == [
        None
    ] * len(runner.STATE_STORE_DEFAULTS)


def test_each_text_file_is_loaded_once_however_old_it_is(spark, tmp_path, monkeypatch):
    run = partial(
        ingest.stream_ingest_rating_files, spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    (tmp_path / "in").mkdir()
    assert run().count() == 0
    (tmp_path / "in" / "a.dat").write_text("1::1::4::10\n1::1::4::10\n\n")
    run()
    (tmp_path / "in" / "b.dat").write_text("2::1::0.5::\nnonsense\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "run_stream", run_and_die_in_second_batch)
        run()
    (tmp_path / "in" / "c.dat").write_text("user::movie\n")
    os.utime(tmp_path / "in" / "c.dat", (inputs.YEAR_2000, inputs.YEAR_2000))
    assert collect_sorted_rows(run()) == [
        ("a.dat", 2, 1, 8.0, 10),
        ("b.dat", 1, 1, 0.5, None),
        ("c.dat", 0, 1, 0.0, None),
    ]


def test_totals_survive_replays_and_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), "k INT, n BIGINT", ["k"])
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 4):
        table.add(
            create_small_df(spark, [(None, 1), (batch_id % 2, 10)], table.schema),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(None, 5), (0, 30), (1, 20)]
    assert collect_sorted_rows(table.read(before=2)) == [(None, 2), (0, 10), (1, 10)]
    assert not any("changes-0000000001" in file for file in table.read().inputFiles())


def test_a_refit_in_the_same_folder_does_not_reach_the_error_monitor(spark, tmp_path):
    feed = [(n, inputs.utc_timestamp(0), 2, 1, 1.0, 0) for n in (1, 2)]
    folder = inputs.write_tables(
        tmp_path / "in", ratings=[(1, 1, 4.0, 0)], rating_feed=feed
    )
    out_dir = f"{tmp_path}/out"
    intake = Intake(inbox=f"{tmp_path}/inbox")
    (tmp_path / "inbox").mkdir()
    for message in feed:
        delivery = inputs.make_arrow_table("rating_feed", [message])
        pq.write_table(delivery, f"{intake.inbox}/{message[0]}.parquet")
        days = modelling.stream_daily_rmse(spark, folder, out_dir, intake)
        refit_with_feed(spark, folder, out_dir)
    assert collect_sorted_rows(days, "n_scored", "n_fallback", "rmse") == [(2, 2, 3.0)]


def test_a_small_batch_reads_only_its_buckets_however_long_the_history(
    spark, tmp_path, monkeypatch
):
    # Two ids and two weeks that fall into different buckets take turns.
    turns = [(0, inputs.YEAR_2000), (2, inputs.YEAR_2000 + 28 * 86_400)] * 10
    feed = [
        (n, inputs.utc_timestamp(0), i, i, 1 + n % 3, at + n)
        for n, (i, at) in enumerate(turns)
    ]
    folder = inputs.write_tables(tmp_path / "in", rating_feed=feed)
    intake = Intake(files_per_batch=1, inbox=f"{tmp_path}/inbox")
    (tmp_path / "inbox").mkdir()
    for message in feed:
        delivery = inputs.make_arrow_table("rating_feed", [message])
        pq.write_table(delivery, f"{intake.inbox}/{message[0]}.parquet")
    scans, scan = [], KeyedTable._scan

    def noted(table, layers):
        scans.append((table.path, [posixpath.basename(layer) for layer in layers]))
        return scan(table, layers)

    monkeypatch.setattr(KeyedTable, "_scan", noted)
    jobs = [job for job in FEED_STREAMS if job.__module__ == activity.__name__][:3]
    results = map_concurrently(
        spark, lambda job: job(spark, folder, None, intake), jobs
    )
    for job, result in results.items():
        assert_matches_sql(result, folder, FEED_STREAMS[job])

    read = [buckets for path, buckets in scans if path.endswith("daily_movie_counts")]
    assert len(read) >= 40 and len(set().union(*read)) == 2
    assert all(
        len(set(buckets)) <= 1 and len(buckets) <= sinks.MAX_LAYERS for buckets in read
    )


def write_micro_batches(folder, batches):
    """Write one file for each batch of messages, and give the intake that takes them in turn."""
    folder.mkdir()
    for number, messages in enumerate(batches):
        pq.write_table(
            inputs.make_arrow_table("rating_feed", messages),
            folder / f"{number}.parquet",
        )
        os.utime(folder / f"{number}.parquet", (inputs.YEAR_2000 + number,) * 2)
    return Intake(files_per_batch=1, inbox=str(folder))


@pytest.mark.parametrize(
    "job", [activity.stream_current_movie_means, activity.stream_rating_sessions]
)
def test_messages_in_any_order_bridge_sittings_and_replace_ratings(
    spark, tmp_path, job
):
    draws = np.random.default_rng(1).integers([3, 8, 10, 500], size=(600, 4)).tolist()
    feed = [
        (
            n,
            inputs.utc_timestamp(0),
            user,
            movie,
            (stars + 1) / 2,
            900 * (time - 250) + n % 2,
        )
        for n, (user, movie, stars, time) in enumerate(draws)
    ]
    folder = inputs.write_tables(tmp_path / "in", rating_feed=feed)
    intake = write_micro_batches(
        tmp_path / "inbox", [feed[part::4] for part in range(4)]
    )
    assert_matches_sql(job(spark, folder, None, intake), folder, FEED_STREAMS[job])


def test_live_means_call_no_python_for_their_keys(spark, odd_dir, monkeypatch):
    streams = []
    monkeypatch.setattr(
        activity, "run_stream", lambda stream, *_, **__: streams.append(stream)
    )
    activity.stream_current_movie_means(spark, odd_dir)
    plan = get_physical_plan(streams[0])
    assert "StateStoreSave" in plan and "PySpark" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "job",
    [
        activity.stream_current_movie_means,
        activity.stream_rating_sessions,
        modelling.stream_online_model,
    ],
)
def test_a_batch_of_a_thousand_reads_no_more_after_ten_times_the_history(
    spark, tmp_path, monkeypatch, job
):
    session = spark.newSession()
    # Vectored reads would escape the file system's count of bytes.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    users = np.random.default_rng(2).integers(np.arange(1, 31_001)).tolist()
    feed = [
        (n, inputs.utc_timestamp(0), user, n % 50, 1 + n % 4, n)
        for n, user in enumerate(users)
    ]
    bounds = itertools.pairwise([0, 2000, 3000, 4000, 29_000, 30_000, 31_000])
    intake = write_micro_batches(
        tmp_path / "inbox", [feed[start:end] for start, end in bounds]
    )
    folder = inputs.write_tables(tmp_path / "in", ratings=[(1, 1, 4.0, 0)])
    read = []

    def metered(stream, handle, *others, **options):
        def handle_and_note(batch, batch_id):
            handle(batch, batch_id)
            counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
            read.append(sum(counter.getBytesRead() for counter in counters))

        runner.run_stream(stream, handle_and_note, *others, **options)

    monkeypatch.setattr(f"{job.__module__}.run_stream", metered)
    job(session, folder, None, intake)
    early, late = read[2] - read[1], read[5] - read[4]
    assert 10_000 < late < 1.25 * early
