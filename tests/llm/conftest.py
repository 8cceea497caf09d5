import os

import pytest

from spindex.llm.inputs import read

WORDS = "the quick brown fox jumps over a lazy dog while seven wise owls watch from tall old trees".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: null, empty, blank, one word, repeated, very long; clashing columns."""
    long_text = " ".join(f"{w}{i}" for i in range(4000) for w in ("word", "other", "thing"))
    texts = [None, "", " \n\t ", "word", "!!! ???", "café é 你好 it's <|endoftext|> 12,5", long_text, long_text]
    texts += [" ".join(WORDS[i % 7 :] + WORDS) + f". End {i}" for i in range(8)]
    rows = [(i, t, None, i, "x") for i, t in enumerate(texts)] + [(3, "word", None, 3, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def base_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"no test tables in {path}")
    return path


@pytest.fixture(scope="session")
def docs(spark, base_dir):
    return read(spark, base_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
