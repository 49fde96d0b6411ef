"""Run one of the corpus queries on a folder of Parquet tables, and store or show its result."""

import argparse
import inspect
from collections.abc import Sequence

from formsift.llm import queries
from formsift.session import get_session
from formsift.sources.outputs import resolve_output, scratch_scope

QUERIES = (
    queries.secret_findings,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passage_removal,
    queries.quality_scores,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.document_fingerprints,
    queries.source_mix_usage,
    queries.token_digests,
    queries.archived_pages,
    queries.whitened_embeddings,
    queries.benchmark_matches,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    parser = argparse.ArgumentParser("formsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", metavar="PATH", help="folder for the whole result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = get_session(f"formsift {options.query.__name__}")
    with scratch_scope(spark):
        result = options.query(spark, options.data)
        if options.output:
            result = resolve_output(spark, options.output).write("result", result)
        result.show(truncate=60)


if __name__ == "__main__":
    main()
