"""Command-line entry point for the corpus jobs: ``python -m wattloom.llm JOB``."""

from wattloom.cli import Program, main
from wattloom.llm import jobs

CORPUS_PROGRAM = Program(
    "wattloom.llm",
    "Filters, deduplication and mixing for training corpora.",
    [jobs],
    {"ledger": {"help": "folder that remembers which texts earlier runs have scanned"}},
)

if __name__ == "__main__":
    main(program=CORPUS_PROGRAM)
