"""Apply one corpus operator to a Parquet table or a folder of archives, and write its result to a new folder."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_duplicates import drop_exact_duplicates
from tillhouse.llm.mixing import mix_sources, repeat_documents, weights_by_name
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.reply_trees import format_reply_trees
from tillhouse.llm.token_counts import TokenizerFile, count_tokens
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.llm.warc import read_archives, write_archives
from tillhouse.runtime import tidy_scratch
from tillhouse.session import build_session

_TABLES = ("docs", "pages", "messages", "labels", "benchmark")


def _mix(docs: DataFrame, weights: str, budget: float, max_copies: int) -> DataFrame:
    return repeat_documents(
        docs,
        mix_sources(docs, weights_by_name(json.loads(weights)), budget, max_copies),
    )


def _count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    return count_tokens(
        docs,
        TokenizerFile.load(Path(tokenizer).name, str(Path(tokenizer).parent)),
        cache,
    )


def _read_archives(folder: str) -> DataFrame:
    return read_archives(SparkSession.active(), folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand's options, except ``--output``, are passed to its operator."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master such as local[8], unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, run: Callable, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for option in required:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    add_command(
        "write-archives",
        "Write pages as WARC files.",
        write_archives,
        "pages",
        "folder",
    )
    add_command(
        "read-archives",
        "Read and reassemble the records of WARC files.",
        _read_archives,
        "folder",
        "output",
    )
    add_command(
        "drop-toxic",
        "Learn from labels and drop toxic documents.",
        drop_toxic,
        "docs",
        "labels",
        "output",
    )
    add_command(
        "drop-copies",
        "Keep one of each group of equal texts.",
        drop_exact_duplicates,
        "docs",
        "output",
    )
    add_command(
        "drop-near-copies",
        "Keep one of each class of similar texts.",
        drop_near_duplicates,
        "docs",
        "output",
    )
    add_command(
        "decontaminate",
        "Drop documents that leak a benchmark.",
        drop_contaminated,
        "docs",
        "benchmark",
        "output",
    )
    add_command(
        "find-personal-data",
        "List the spans of personal data.",
        find_personal_data,
        "docs",
        "output",
    )
    add_command(
        "count-tokens",
        "Count tokens through a cache.",
        _count_tokens,
        "docs",
        "tokenizer",
        "cache",
        "output",
    )
    subparser = add_command(
        "cut-repeats",
        "Cut out passages that occur twice.",
        remove_repeated_passages,
        "docs",
        "output",
    )
    subparser.add_argument(
        "--length", type=int, default=200, help="the shortest passage, in bytes"
    )
    subparser = add_command(
        "format-chats",
        "Format reply trees as conversations.",
        format_reply_trees,
        "messages",
        "output",
    )
    subparser.add_argument(
        "--branches",
        type=int,
        default=1,
        help="the number of paths to take from each tree",
    )
    subparser = add_command(
        "mix",
        "Mix sources to the weights of a JSON object.",
        _mix,
        "docs",
        "weights",
        "output",
    )
    subparser.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="the size of the mix relative to the corpus",
    )
    subparser.add_argument("--max-copies", type=int, default=2)
    return parser


@tidy_scratch()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand and clean up its intermediate tables."""
    options = vars(build_parser().parse_args(arguments))
    run = options.pop("run")
    master = options.pop("master")
    output = options.pop("output", None)
    spark = SparkSession.getActiveSession() or build_session(master=master)
    result = run(
        **{
            name: spark.read.parquet(value) if name in _TABLES else value
            for name, value in options.items()
        }
    )
    if output is not None:
        result.write.parquet(output)


if __name__ == "__main__":
    main()
