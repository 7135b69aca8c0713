"""Run one corpus operator with its production settings: ``python -m footfall.llm JOB DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import queries
from footfall.session import build_session
from footfall.sources.storage import hadoop_uri

JOBS = {
    "identify-languages": queries.document_languages,
    "apply-rules": queries.rule_verdicts,
    "score-quality": queries.quality_scores,
    "score-fluency": queries.fluency_scores,
    "find-secrets": queries.secret_findings,
    "find-copies": queries.exact_copies,
    "find-near-copies": queries.near_copies,
    "remove-repeats": queries.texts_without_repeats,
    "mix-sources": queries.source_mix,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet. If the output directory exists, fail without modifying it."""
    parser = argparse.ArgumentParser(
        prog="python -m footfall.llm",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(query)}" for name, query in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet and, to score quality, labels.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"footfall {args.job}")
    JOBS[args.job](spark, args.data_dir).write.parquet(hadoop_uri(args.output))


if __name__ == "__main__":
    main()
