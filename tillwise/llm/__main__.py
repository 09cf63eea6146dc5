"""Apply a corpus operator to a Parquet table and write the full result to a new directory."""

import argparse
from collections.abc import Sequence

from tillwise.llm import (
    chat,
    classifier,
    embeddings,
    licenses,
    minhash,
    packing,
    rules,
    sentence_pieces,
    substrings,
    suffixes,
)
from tillwise.session import build_session
from tillwise.sources.scratch import scratch_scope

OPERATORS = {
    "rules": rules.apply_rules,
    "classify": classifier.classify,
    "licenses": licenses.scan_licenses,
    "minhash": minhash.near_duplicates,
    "embeddings": embeddings.near_duplicates,
    "substrings": substrings.remove_repeats,
    "suffixes": suffixes.remove_repeats,
    "chat": chat.format_conversations,
    "encode": sentence_pieces.encode,
    "decode": sentence_pieces.decode,
    "pack": lambda docs: packing.assemble_sequences(packing.pack_documents(docs)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator with its default settings."""
    parser = argparse.ArgumentParser(prog="python -m tillwise.llm", description=__doc__)
    parser.add_argument("operator", choices=OPERATORS)
    parser.add_argument("table", help="the Parquet file or folder to read")
    parser.add_argument("output", help="the folder to write, which must not exist")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        OPERATORS[args.operator](spark.read.parquet(args.table)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
