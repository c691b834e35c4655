"""Command-line entry points for the jobs that read and write locations.

    python -m reelmart.cli genre-counts <input> <output>
    python -m reelmart.cli movie-ids-by-tag <input collection> <output collection> [--early-users]
"""

from __future__ import annotations

import argparse

from reelmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the named job."""
    parser = argparse.ArgumentParser(prog="reelmart")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("genre-counts", "genre-counts-sorted"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("movie-ids-by-tag")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--input-format", default="parquet", help="a Spark format, or jsonl for JSON Lines documents")
    p.add_argument("--output-format", default="json")
    p.add_argument("--early-users", action="store_true")
    p = sub.add_parser("catalog-etl")
    for a in ("dump", "catalog", "rejects", "batches"):
        p.add_argument(a)
    p = sub.add_parser("catalog-upsert")
    for a in ("catalog", "puts", "output", "quarantine", "index"):
        p.add_argument(a)
    args = parser.parse_args(argv)

    spark = build_session(f"reelmart-{args.job}")
    if args.job == "genre-counts":
        from reelmart.plans.movies import run_genre_counts
        run_genre_counts(spark, args.input, args.output)
    elif args.job == "genre-counts-sorted":
        from reelmart.plans.movies import run_genre_counts_sorted
        run_genre_counts_sorted(spark, args.input, args.output)
    elif args.job == "movie-ids-by-tag":
        from reelmart.plans.tags import EARLY_USER_LIMIT, run_movie_ids_by_tag
        run_movie_ids_by_tag(spark, args.input, args.output, args.input_format, args.output_format,
                             EARLY_USER_LIMIT if args.early_users else None)
    elif args.job == "catalog-etl":
        from reelmart.plans.catalog import run_catalog_etl
        run_catalog_etl(spark, args.dump, args.catalog, args.rejects, args.batches)
    elif args.job == "catalog-upsert":
        from reelmart.plans.keyed_tables import run_catalog_upsert
        run_catalog_upsert(spark, args.catalog, args.puts, args.output, args.quarantine, args.index)


if __name__ == "__main__":
    main()
