"""Run one job from the command line and store its result.

    python -m talkloom <job> <data_root> <output> [--format parquet|json|csv]
    python -m talkloom --catalog-from-csv <folder of CSV extracts> <collection>
    python -m talkloom --load-delivery <folder of CSV extracts> <collection> <run>
                       [--reader-option KEY=VALUE ...] [--writer-option KEY=VALUE ...]
    python -m talkloom --list

``data_root`` is the folder holding one ``<table>.parquet`` per input table.
The second form reads ``<extract>.csv`` files and upserts the catalog into a standing
collection, which it makes if need be.  The third form loads one named delivery, whole or
partial, into a collection that records its runs; a run loaded before changes nothing.  The session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from .plans import books, catalog, graph, history, io, learn, requests, streams, suggestions, tags
from .session import build_session

MODULES = (catalog, tags, history, books, requests, io, graph, streams, learn, suggestions)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "root")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="talkloom")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--catalog-from-csv", nargs=2, metavar=("FOLDER", "COLLECTION"))
    parser.add_argument("--load-delivery", nargs=3, metavar=("FOLDER", "COLLECTION", "RUN"))
    parser.add_argument("--reader-option", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--writer-option", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    if args.load_delivery:
        folder, target, run = args.load_delivery
        reader, writer = (dict(o.split("=", 1) for o in options) for options in (args.reader_option, args.writer_option))
        loaded = catalog.load_delivery(build_session(), {name: f"{folder}/{name}.csv" for name in catalog.EXTRACTS}, target, run,
                                       reader_options=reader, writer_options=writer)
        print("loaded" if loaded else "already loaded")
        return 0
    if args.catalog_from_csv:
        folder, target = args.catalog_from_csv
        spark = build_session()
        extracts = catalog.read_csv_extracts(spark, {name: f"{folder}/{name}.csv" for name in catalog.EXTRACTS})
        print(catalog.catalog_job(spark, extracts, target))
        return 0
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.root or not args.output:
        parser.error("usage: talkloom <job> <data_root> <output>")
    spark = build_session()
    table[args.job](spark, args.root).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
