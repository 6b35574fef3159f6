"""Standalone jobs: ``python -m weekwise <job> --tables DIR ...``.

Each job builds a session, reads the tables it needs from ``--tables``
(Parquet, declared schemas), runs, and writes its result table to ``--out``
as Parquet, replacing the previous one. Session settings (master, memory,
``spark.checkpoint.dir``) come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from weekwise.session import build_session


FEED_JOBS = {
    "feed-latest": "apply new delivery messages to the latest quantity per region, product and week",
    "restated-sales": "apply new delivery messages to the weekly sales",
    "product-week-totals": "apply new delivery messages to the weekly totals per product",
    "trend-index": "apply new delivery messages to the seasonality index of all products",
}


def _products(text: str) -> list[str] | None:
    """The listed product ids, or None, for all products, if there are none."""
    return [p for p in text.split(",") if p] or None


def _parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="weekwise", description=__doc__)
    sub = ap.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, out: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
        if out:
            p.add_argument("--out", required=True, help="result table folder (replaced)")
        p.add_argument("--shuffle-partitions", type=int, default=None)
        return p

    p = job("trend-seasonality", "moving-average seasonality index")
    p.add_argument("--products", type=_products, default=["PRODUCT1", "PRODUCT2"],
                   help="comma-separated product ids; empty for all products")
    p.add_argument("--cap", type=float, default=700000)
    p.add_argument("--order", type=int, default=17)
    p.add_argument("--on-short", choices=["drop", "error"], default="drop")
    p.add_argument("--on-invalid", choices=["drop", "error"], default="drop")

    p = job("level-seasonality", "mean-based seasonality index")
    p.add_argument("--products", type=_products, default=["PRODUCT1", "PRODUCT2"])
    p.add_argument("--min-year", type=int, default=2015)
    p.add_argument("--cap", type=float, default=9999999)
    p.add_argument("--on-invalid", choices=["drop", "error"], default="drop")

    p = job("volume-forecast", "seasonal forecast of each region and product for a year")
    p.add_argument("--year", type=int, default=2019)

    p = job("new-listing-forecast", "weekly volume in the coming year of series listed only lately")
    p.add_argument("--year", type=int, required=True, help="the year to forecast")

    p = job("planning-history", "weekly sales with restatements applied and short gaps filled")
    p.add_argument("--longest-gap", type=int, default=8, help="most weeks in a row that are filled")

    p = job("clean-sales", "cleaned weekly sales with product names")
    p.add_argument("--products", type=_products, default=["PRODUCT1", "PRODUCT2"])

    p = job("demand-forecast", "train a demand model and save test predictions in long form")
    p.add_argument("--start", default="201501")
    p.add_argument("--end", default="201652")
    p.add_argument("--cutoff", default="201630")
    p.add_argument("--model", choices=["tree", "linear", "forest"], default="tree")

    p = job("item-forecast", "predict the demand of each region and item from its own history")
    p.add_argument("--first", default="201501", help="first week to learn from")
    p.add_argument("--cutoff", default="201630", help="last week to learn from")
    p.add_argument("--last", default="201652", help="last week to predict")

    p = job("train-demand", "fit the demand tree and save it, to be used by score-demand", out=False)
    p.add_argument("--model", required=True, help="folder for the new model")
    p.add_argument("--start", default="201501")
    p.add_argument("--cutoff", default="201630")

    p = job("score-demand", "predict the demand of later weeks with a saved model")
    p.add_argument("--model", required=True, help="folder of the model")
    p.add_argument("--after", default="201652", help="last week that is not scored")

    p = job("quarantine-weekly", "split weekly sales into clean and quarantined rows", out=False)
    p.add_argument("--clean-out", required=True)
    p.add_argument("--quarantine-out", required=True)

    p = job("parse-channel-lines", "type group sales lines, quarantining bad lines", out=False)
    p.add_argument("--good-out", required=True)
    p.add_argument("--quarantine-out", required=True)

    for name, help_text in FEED_JOBS.items():
        p = job(name, help_text)
        p.add_argument("--root", required=True, help="shared folder that keeps the job's state from run to run")
        p.add_argument("--buckets", type=int, default=16,
                       help="parts of the kept tables, counted at the first run; aim for a few hundred MB each")

    p = sub.add_parser("text-to-csv", help="non-blank lines of a text file as one CSV file")
    p.add_argument("--text", required=True)
    p.add_argument("--out", required=True)

    p = job("export-weekly-csv", "weekly table as headerless CSV part files")
    return ap


def run(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app=f"weekwise-{args.job}",
                          shuffle_partitions=getattr(args, "shuffle_partitions", None))
    from weekwise.sources.files import write_table

    if args.job == "trend-seasonality":
        from weekwise.plans.seasonality import trend_seasonality

        write_table(trend_seasonality(spark, args.tables, args.products, args.cap, args.order,
                                      args.on_short, args.on_invalid), args.out)
    elif args.job == "level-seasonality":
        from weekwise.plans.seasonality import level_seasonality

        write_table(level_seasonality(spark, args.tables, args.products, args.min_year, args.cap,
                                      args.on_invalid), args.out)
    elif args.job == "volume-forecast":
        from weekwise.plans.outlook import seasonal_volume_forecast

        write_table(seasonal_volume_forecast(spark, args.tables, args.year), args.out)
    elif args.job == "new-listing-forecast":
        from weekwise.plans.outlook import new_listing_forecast

        write_table(new_listing_forecast(spark, args.tables, args.year), args.out)
    elif args.job == "planning-history":
        from weekwise.plans.history import planning_history

        write_table(planning_history(spark, args.tables, args.longest_gap), args.out)
    elif args.job == "clean-sales":
        from weekwise.plans.enrich import clean_weekly_sales

        write_table(clean_weekly_sales(spark, args.tables, args.products), args.out)
    elif args.job == "demand-forecast":
        from weekwise.plans.forecast import forecast_demand
        from weekwise.sources.tables import read_table

        out = forecast_demand(read_table(spark, args.tables, "promo_weekly"), args.start, args.end,
                              args.cutoff, args.model)
        write_table(out, args.out)
    elif args.job == "item-forecast":
        from weekwise.plans.demand import series_demand_forecast

        write_table(series_demand_forecast(spark, args.tables, args.first, args.cutoff, args.last), args.out)
    elif args.job in ("train-demand", "score-demand"):
        from weekwise.plans.forecast import score_demand, train_demand_tree
        from weekwise.sources.tables import read_table

        promo = read_table(spark, args.tables, "promo_weekly")
        if args.job == "train-demand":
            train_demand_tree(promo, args.model, args.start, args.cutoff)
        else:
            write_table(score_demand(promo, args.model, args.after), args.out)
    elif args.job == "quarantine-weekly":
        from weekwise.plans.quality import write_quarantine_split

        write_quarantine_split(spark, args.tables, args.clean_out, args.quarantine_out)
    elif args.job == "parse-channel-lines":
        from weekwise.plans.channel import write_parsed_lines
        from weekwise.sources.tables import read_table

        write_parsed_lines(read_table(spark, args.tables, "channel_lines"), args.good_out,
                           args.quarantine_out)
    elif args.job in FEED_JOBS:
        from weekwise.streaming import feed, restated

        if args.job == "feed-latest":
            table = feed.latest_restatements(spark, args.tables, feed.StreamFolders(args.root), args.buckets)
        else:
            update = {"restated-sales": restated.restated_sales, "trend-index": restated.trend_index,
                      "product-week-totals": restated.product_week_totals}[args.job]
            table = update(spark, args.tables, args.root, args.buckets)
        write_table(table, args.out)
    elif args.job == "text-to-csv":
        from weekwise.plans.exports import text_to_csv

        text_to_csv(spark, args.text, args.out)
    elif args.job == "export-weekly-csv":
        from weekwise.plans.exports import export_weekly_csv
        from weekwise.sources.tables import read_table

        export_weekly_csv(read_table(spark, args.tables, "weekly_volume"), args.out)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
