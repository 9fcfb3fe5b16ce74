import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from offerlab.session import prepare


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    prepare(spark)


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with columns whose names the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", 0, 1.5, "x", 7) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, "
                                     "score double, id string, size long")
    return make
