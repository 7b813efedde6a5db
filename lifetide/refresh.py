"""Nightly refresh of the customer table.

    python -m lifetide.refresh --data /data/retail --out /published/retail
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lifetide.functions.timecalc import DEFAULT_ANALYSIS_DATE
from lifetide.operators.cleaning import DEFAULT_COUNTRY
from lifetide.plans import jobs


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Refresh the customer table from lines, feed and workbooks.")
    parser.add_argument("--data", required=True, help="folder with invoice_lines, line_feed and sheet_rows")
    parser.add_argument("--out", required=True, help="folder that keeps the published table and the quarantine")
    parser.add_argument("--date", type=dt.datetime.fromisoformat, default=DEFAULT_ANALYSIS_DATE, help="analysis date")
    parser.add_argument("--country", default=DEFAULT_COUNTRY, help="country whose customers get a forecast")
    parser.add_argument("--months", type=int, default=6, help="months of the forecast")
    chosen = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("customer table refresh").getOrCreate()
    table = jobs.customer_table_refresh(spark, chosen.data, chosen.months, chosen.country, chosen.date, chosen.out)
    print(f"published {table.count()} customers in {chosen.out}/customers")


if __name__ == "__main__":
    main()
