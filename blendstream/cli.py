"""Run a named job over a data folder from the command line.

    python -m blendstream.cli JOB FOLDER [--rows N] [--output PATH]

Prints the first rows of the result (25 by default, untruncated) or, with
``--output``, writes the whole result as Parquet.  ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from blendstream.plans import batch, streams
from blendstream.session import build_session
from blendstream.sources.sinks import to_console, write_table


def jobs() -> dict:
    """Job name to function, for batch and streaming jobs."""
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=25)
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"need a known job and a data folder; known jobs: {', '.join(sorted(available))}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.output:
        write_table(result, args.output, mode="overwrite")
    else:
        to_console(result, args.rows)


if __name__ == "__main__":
    main()
