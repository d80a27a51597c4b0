import math
import os

import pytest
from tokenizers import Tokenizer

from postsift.llm.tokens import DEFAULT_TOKENIZER, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, make_data_folder

EDGE_CASE_EMBEDDINGS = [
    (0, [0.5, -0.25]),
    (50, [0.5, -0.25]),
    (100, None),
    (150, [0.0, 0.0]),
    (-50, [-0.001, 3000.0]),
    (1, [math.nan, 1.0]),
    (2, [math.inf, 1.0]),
    (3, [None, 1.0]),
    *((n, [0.125, 0.125]) for n in range(4, 12)),
]


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def tables(request, spark, sample_dir, tmp_path_factory):
    """Run a test against the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    edge_cases = {
        "documents": [
            (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, -3)
        ],
        "labels": [(n, None, [0, 1, None][n % 3]) for n in range(-3, 40)],
        "embeddings": EDGE_CASE_EMBEDDINGS,
    }
    return make_data_folder(
        tmp_path_factory.mktemp("corpus"),
        **(edge_cases if request.param == "odd" else {})
    )
