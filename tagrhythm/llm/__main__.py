"""Apply one text operator to the tables in a folder, and print or write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tagrhythm.llm import queries
from tagrhythm.session import build_session

COMMANDS = {
    "minhash": queries.minhash_components,
    "simhash": queries.simhash_components,
    "exact-repeats": queries.exact_repeat_removal,
    "fuzzy-repeats": queries.fuzzy_repeat_removal,
    "decontamination": queries.benchmark_contamination,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "language": queries.document_languages,
    "chat": queries.formatted_conversations,
    "packing": queries.packed_pieces,
    "token-counts": queries.token_counts,
    "infilling": queries.infilling_examples,
    "vector-codes": queries.embedding_codes,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tagrhythm.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--out",
            help="a new Parquet folder for the result; without it, some rows are printed",
        )
    args = parser.parse_args(argv)
    result_df = COMMANDS[args.command](build_session(), args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
