"""Partial results of stream batches, with numbers made up for the tests."""

from pyspark.sql import functions as F

from territoria.streaming import merged_runs


def test_runs_hold_every_batch_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_runs, "FAN_IN", 2)
    folder = str(tmp_path)

    def merge(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(i):
        return spark.createDataFrame([("all", 1 << i), (f"only{i % 3}", 1)], "k string, n bigint").coalesce(1)

    schema = batch(0).schema
    assert merged_runs.read_partials(spark, folder, schema).count() == 0
    for i in range(7):
        merged_runs.add_batch(batch(i), i, folder, merge)
        if i in (3, 4):
            # A stop after the write but before the stream noted it: the batch comes again.
            merged_runs.add_batch(batch(i), i, folder, merge)
        total = merge(merged_runs.read_partials(spark, folder, schema)).where("k = 'all'").first()["n"]
        assert total == (2 << i) - 1
    runs = [r[len(folder) + 1:] for r in merged_runs.covering_runs(spark, folder)]
    assert runs == ["level2/until3", "level1/until5", "level0/until6"]


def test_a_stop_while_merging_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_runs, "FAN_IN", 2)
    folder = str(tmp_path)
    rows = spark.createDataFrame([(1,)], "n bigint").coalesce(1)

    def stop(df):
        raise RuntimeError("stopped")

    merged_runs.add_batch(rows, 0, folder, stop)
    try:
        merged_runs.add_batch(rows, 1, folder, stop)
    except RuntimeError:
        pass
    assert merged_runs.read_partials(spark, folder, rows.schema).count() == 2
    merged_runs.add_batch(rows, 1, folder, lambda df: df.agg(F.sum("n").alias("n")))
    assert [r["n"] for r in merged_runs.read_partials(spark, folder, rows.schema).collect()] == [2]
