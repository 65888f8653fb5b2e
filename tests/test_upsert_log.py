from crmlens.sinks.versioned import UpsertLog


def test_log_merges_latest_rows_per_key_and_compacts(spark, scratch):
    log = UpsertLog(spark, f"{scratch}/log", ["k"])
    log.write_batch(spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 1)], "k string, v int"), 0)
    log.write_batch(spark.createDataFrame([("a", 3)], "k string, v int"), 1)
    log.write_batch(spark.createDataFrame([(None, 9)], "k string, v int"), 2)
    want = {("a", 3), ("b", 1), (None, 9)}
    assert {tuple(r) for r in log.read().collect()} == want
    assert {tuple(r) for r in log.read(upto=0).collect()} == {("a", 1), ("a", 2), ("b", 1), (None, 1)}
    log.compact(1)
    log.write_batch(spark.createDataFrame([("b", 5)], "k string, v int"), 3)
    assert {tuple(r) for r in log.read().collect()} == {("a", 3), ("b", 5), (None, 9)}
    assert {tuple(r) for r in log.read(upto=1).collect()} == {("a", 3), ("b", 1), (None, 1)}
    # a replayed batch rewrites its folder with the same rows
    log.write_batch(spark.createDataFrame([("b", 5)], "k string, v int"), 3)
    assert {tuple(r) for r in log.read().collect()} == {("a", 3), ("b", 5), (None, 9)}
    assert log.has_batches_before(1) and not log.has_batches_before(0)
