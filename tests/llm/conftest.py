import os

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from feedrank.llm.jobs import load_vocabulary

# Spark jobs from other tests can saturate all cores while Hypothesis generates examples.
settings.register_profile("beside spark", suppress_health_check=[HealthCheck.too_slow])
settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()
