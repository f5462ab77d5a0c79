"""Small made-up documents, odd ones included, shared by the tests of the text operators."""

import os
import random
from pathlib import Path

import pytest

# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "the", "of", "Été", "x1", "zeta", "eta"]) + rng.choice(["", "", str(rng.randrange(500))]) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with missing ids and texts, repeats, extra columns named like the operators' own."""
    rng = random.Random(11)
    rows = [(i, sentence(rng, rng.randrange(1, 120)), "x") for i in range(60)]
    rows += [(60, None, None), (61, "", "x"), (62, " \n\t ", "x"), (None, sentence(rng, 30), "x"), (None, None, None)]
    rows += [(63, "word " * 30_000, "x"), (64, "x" * 200_000, "x"), (65, "one two", "x"), (66, "<|endoftext|> ▁  😀 中文", "x")]
    rows += [rows[3], rows[3], (67, rows[5][1], "x"), (68, rows[5][1].upper(), "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, row string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
