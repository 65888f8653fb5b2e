"""Command-line entry point for the reporting jobs (``spark-submit -m crmlens ...``).

    python -m crmlens attribution --data /lake/crm --target /reports/won_oppo_forecast --as-of 2026-06-30
    python -m crmlens lead-owners --data /lake/crm --target /reports/lead_members [--roster-workbooks DIR]
    python -m crmlens land-pages --data /lake/crm --target /lake/crm_landed
    python -m crmlens merge-changes --data /lake/crm --target /lake/deals
    python -m crmlens region-workbooks --data /lake/crm --target /reports/by_region --as-of 2026-06-30
    python -m crmlens query --data /lake/crm --sql "SELECT Id, Owner.Name FROM opportunity WHERE StageName = :stage" \\
        --set stage="Closed Won" [--target /exports/won]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crmlens.functions.fiscal import DEFAULT_FISCAL_START_MONTH
from crmlens.plans import adhoc, deal_table, jobs
from crmlens.session import apply_recommended_conf
from crmlens.sinks import reports


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crmlens", description="CRM sales reporting jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, helptext in [
        ("attribution", "forecast attribution: 'Opportunity Data', 'Forecast Data', 'Final_raw'"),
        ("lead-owners", "lead ownership: 'Final Output'"),
        ("land-pages", "typed tables, quarantine, errors and run status from landed reply pages"),
        ("merge-changes", "apply the deal change feed to the deal table incrementally"),
        ("region-workbooks", "the attribution report as one workbook per owner region"),
    ]:
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--data", required=True, help="folder holding one Parquet table per CRM entity")
        p.add_argument("--target", required=True, help="output folder")
        if name in ("attribution", "region-workbooks"):
            p.add_argument("--as-of", required=True, help="reporting date; its fiscal year is reported")
            p.add_argument("--fiscal-start-month", type=int, default=DEFAULT_FISCAL_START_MONTH)
        if name == "lead-owners":
            p.add_argument("--roster-workbooks", help="folder of workbooks with a 'Sales Members' sheet")
            p.add_argument("--prefer", choices=["old", "new"], default="old",
                           help="which value of a within-team handover keeps the slot")
    p = sub.add_parser("query", help="run Spark SQL over the CRM tables; prints one JSON record per line")
    p.add_argument("--data", required=True, help="folder holding one Parquet table per CRM entity")
    p.add_argument("--sql", default=adhoc.DEFAULT_QUERY, help="the query, with :name for values")
    p.add_argument("--set", action="append", type=lambda s: s.split("=", 1), metavar="NAME=VALUE", help="value of :NAME, as text")
    p.add_argument("--target", help="write the records as a folder of JSON files instead")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"crmlens-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "attribution":
        jobs.run_forecast_attribution(spark, args.data, args.target, args.as_of, args.fiscal_start_month)
    elif args.job == "lead-owners":
        jobs.run_lead_owners(spark, args.data, args.target, prefer=args.prefer, roster_workbooks=args.roster_workbooks)
    elif args.job == "land-pages":
        jobs.run_page_landing(spark, args.data, args.target)
    elif args.job == "merge-changes":
        deal_table.run_change_merge(spark, args.data, args.target)
    elif args.job == "region-workbooks":
        jobs.run_region_workbooks(
            spark, args.data, args.target, as_of=args.as_of, fiscal_start_month=args.fiscal_start_month
        ).show(truncate=False)
    elif args.job == "query":
        records = adhoc.adhoc_query(spark, args.data, args.sql, dict(args.set) if args.set else None)
        docs = adhoc.json_records(records)
        if args.target:
            reports.write_json_documents(docs, args.target, "record")
        else:
            for row in docs.toLocalIterator():
                print(row.record)
    return 0


if __name__ == "__main__":
    sys.exit(main())
