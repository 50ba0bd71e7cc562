"""The folder of tokenizer files."""

import os

import pytest


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return folder
