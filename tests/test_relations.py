from pyspark.sql import Row

from crmlens.operators.relations import attach_parent, attach_parent_chain, union_batches


def test_parent_lookup_and_chain(spark):
    child = spark.createDataFrame([("c1", "p1"), ("c2", None), ("c3", "p9")], "Id string, ParentId string")
    # made-up parents, one listed twice
    parent = spark.createDataFrame(
        [("p1", "P one", "u1"), ("p1", "P one", "u1"), ("p2", "P two", None)], "Id string, Name string, OwnerId string"
    )
    users = spark.createDataFrame([("u1", "Ann")], "Id string, Name string")
    one = {r.Id: r for r in attach_parent(child, "ParentId", parent, "Parent", ["Name"]).collect()}
    assert one["c1"].Parent.Name == "P one" and one["c2"].Parent is None and one["c3"].Parent is None
    assert len(one) == 3
    two = attach_parent_chain(
        child, [("ParentId", parent, "Parent", ["Name", "OwnerId"]), ("Parent.OwnerId", users, "Owner", ["Name"])]
    )
    rows = {r.Id: r for r in two.collect()}
    assert rows["c1"].Parent.Owner.Name == "Ann"
    assert rows["c2"].Parent is None


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([Row(Id="1", x=1)])
    b = spark.createDataFrame([Row(Id="1", y="b")])
    out = union_batches([a, b, a]).collect()
    assert len(out) == 3 and {r.Id for r in out} == {"1"}
    assert sorted(((r.x, r.y) for r in out), key=str) == sorted([(1, None), (None, "b"), (1, None)], key=str)
