"""Streaming jobs: equal to batch scoring, several micro-batches, restarts add nothing."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tarmac.learning import classifier as clf
from tarmac.plans import training
from tarmac.sources.topic import subscribe_landed
from tarmac.streaming import jobs
from tarmac.streaming.scoring import coerce


def _rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_restart_from_checkpoint_adds_no_rows(spark, small, tmp_path):
    out = str(tmp_path / "landing")
    stream = subscribe_landed(spark, small, file_glob="flight_messages.parquet")
    first = jobs.run_file_sink(stream, out)
    n = spark.read.parquet(first).count()
    again = jobs.run_file_sink(subscribe_landed(spark, small, file_glob="flight_messages.parquet"), out)
    assert spark.read.parquet(again).count() == n
    assert n == spark.read.parquet(f"{small}/flight_messages.parquet").count()


def test_replayed_sample_matches_batch_scoring(spark, small):
    replay = jobs.replay_sample_predictions(spark, small)
    assert replay.count() == 1000
    scored = training.score_clean_table(spark, small)
    joined = replay.join(scored.select("flight_id", F.col("prediction").alias("batch")), "flight_id")
    assert joined.count() == 1000
    assert joined.where(F.col("prediction") != F.col("batch")).count() == 0
    labels = {r.label for r in replay.select("label").distinct().collect()}
    assert labels <= {"ATRASADO ✈ ", "A TEMPO ✅"}


def test_table_stream_reads_a_folder_of_parts(spark, small, tmp_path):
    from tarmac.sources.topic import subscribe_table
    folder = str(tmp_path / "landed")
    spark.read.parquet(f"{small}/flight_messages.parquet").repartition(3).write.parquet(folder)
    out = jobs.run_file_sink(subscribe_table(spark, folder), str(tmp_path / "out"))
    assert spark.read.parquet(out).count() == spark.read.parquet(folder).count()


def test_file_stream_runs_in_several_batches(spark, small, tmp_path):
    folder = str(tmp_path / "messages")
    rows = spark.read.parquet(f"{small}/flight_messages.parquet").select("payload").repartition(3)
    rows.write.text(folder)
    from tarmac.sources.topic import subscribe_text
    query = jobs.start_file_sink(coerce(subscribe_text(spark, folder), ["payload"]), str(tmp_path / "out"))
    query.awaitTermination()
    commits = os.listdir(str(tmp_path / "out" / "sink_checkpoint" / "commits"))
    assert len([c for c in commits if c.isdigit()]) == 3


def test_long_running_scoring_keeps_up_with_new_files(spark, small, tmp_path):
    from tarmac.sources.topic import subscribe_text
    trained = training.trained_models(spark, small)
    folder = str(tmp_path / "incoming")
    payloads = spark.read.parquet(f"{small}/flight_messages.parquet").select("payload")
    payloads.limit(50).write.text(f"{folder}/a")
    stream = subscribe_text(spark, f"{folder}/*")
    query = jobs.start_scoring(stream, trained.run, str(tmp_path / "out"), ["payload"],
                               trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        first = spark.read.parquet(str(tmp_path / "out" / "sink")).count()
        payloads.limit(30).write.text(f"{folder}/b")
        query.processAllAvailable()
        second = spark.read.parquet(str(tmp_path / "out" / "sink")).count()
    finally:
        query.stop()
    assert (first, second) == (50, 80)


def _landed_folder(spark, tables, folder):
    """The landed messages of ``tables`` as a folder, one file per call of the returned function."""
    messages = spark.read.parquet(f"{tables}/flight_messages.parquet")

    def land(part):
        messages.where(F.col("msg_id") % 2 == part).coalesce(1).write.mode("append").parquet(
            f"{folder}/flight_messages.parquet")
    return land


def test_interrupted_landing_takes_every_message_once(spark, tiny, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    land = _landed_folder(spark, tiny, tables)
    land(0)
    land(1)
    stream = jobs.landed_messages(spark, tables, files_per_batch=1).select(*jobs.LANDED, "payload")
    query = jobs.start_file_sink(stream, out, trigger={"processingTime": "1 hour"})
    while query.isActive and query.lastProgress is None:
        time.sleep(0.1)
    query.stop()
    everything = spark.read.parquet(f"{tiny}/flight_messages.parquet").select(*jobs.LANDED, "payload")
    assert 0 < spark.read.parquet(f"{out}/sink").count() < everything.count()
    landed = jobs.topic_subscribe(spark, tables, out=out)
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, everything.collect()))


@pytest.mark.parametrize("job", [jobs.land_messages_stream, jobs.score_flight_stream, jobs.live_accuracy])
def test_stopped_jobs_continue_with_new_messages(spark, tiny, tmp_path, monkeypatch, job):
    trained = training.trained_models(spark, tiny, settings=clf.BoostingSettings(max_iter=2))
    monkeypatch.setattr(jobs, "trained_models", lambda *_: trained)
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    land = _landed_folder(spark, tiny, tables)
    land(0)
    job(spark, tables, out=out)
    land(1)
    continued = job(spark, tables, out=out)
    assert sorted(map(str, continued.collect())) == sorted(map(str, job(spark, tiny).collect()))


def test_restarted_replay_adds_no_rows(spark, tiny, tmp_path, monkeypatch):
    trained = training.trained_models(spark, tiny, settings=clf.BoostingSettings(max_iter=2))
    monkeypatch.setattr(jobs, "trained_models", lambda *_: trained)
    out = str(tmp_path / "out")
    first = jobs.replay_sample_predictions(spark, tiny, out=out).count()
    written = spark.read.parquet(f"{out}/sink").count()
    jobs.replay_sample_predictions(spark, tiny, out=out)
    assert spark.read.parquet(f"{out}/sink").count() == written == first
