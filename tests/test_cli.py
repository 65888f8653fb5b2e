import json

from crmlens import cli


def test_cli_query_prints_and_writes_records(spark, sf0001, scratch, capsys):
    ask = ["query", "--data", sf0001, "--sql", "SELECT Id, Amount FROM opportunity WHERE StageName = :stage", "--set", "stage=Closed Won"]
    want = spark.read.parquet(f"{sf0001}/opportunity.parquet").where("StageName = 'Closed Won'").select("Id").collect()
    assert cli.main(ask) == 0
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert sorted(r["Id"] for r in printed) == sorted(r.Id for r in want)
    assert all(set(r) == {"Id", "Amount"} for r in printed)
    assert cli.main([*ask, "--target", f"{scratch}/won"]) == 0
    assert spark.read.text(f"{scratch}/won").count() == len(want)
