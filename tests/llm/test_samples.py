import pyarrow as pa

from crmlens.llm.samples import in_parts, small_batches


def test_long_texts_come_in_small_batches_and_whole(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)

    def sizes(batches):
        for batch in batches:
            lengths = [len(t.as_py()) for t in batch.column(0)]
            yield pa.record_batch([pa.array([len(lengths)]), pa.array([sum(lengths)])], ["texts", "characters"])

    try:
        small_batches(spark, "1m")
        texts = spark.range(0, 100, 1, 1).selectExpr("repeat('long text ', 10000) AS text")
        found = texts.mapInArrow(sizes, "texts long, characters long").collect()
        small_batches(spark, "2m")
        assert spark.conf.get(setting) == "1m"  # a limit that is set stays
    finally:
        spark.conf.unset(setting)
        if before is not None:
            spark.conf.set(setting, before)
    assert sum(r.texts for r in found) == 100
    assert sum(r.characters for r in found) == 100 * 100_000
    assert max(r.characters for r in found) < 1_500_000


def test_parts_hold_all_rows_in_order():
    whole = pa.record_batch([pa.array(range(2500))], ["n"])
    parts = list(in_parts(iter([whole, whole.slice(0, 0), whole.slice(0, 3)])))
    assert [p.num_rows for p in parts] == [1000, 1000, 500, 3]
    assert [n for p in parts for n in p.column(0).to_pylist()] == [*range(2500), 0, 1, 2]
