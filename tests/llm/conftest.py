import os

import pytest

from casewise.llm.common import share_library

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, rank int"


@pytest.fixture(scope="session", autouse=True)
def library_on_executors(spark):
    share_library(spark)


@pytest.fixture
def documents(spark):
    """Build a documents table from texts or (id, text, lang, source) rows.

    It has two more columns than it needs, named like columns that operators add.
    """
    def build(*rows):
        full = [(i, r, None, None) if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or ""), "other", 0) for r in full], SCHEMA)

    return build


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
