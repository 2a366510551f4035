"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def library_ids():
    """Return a factory that loads a reference encoder using a tokenizer file's native library."""

    def load_encoder(filename: str):
        path = str(Path(os.environ["TOKENIZER_DIR"], filename))
        if filename.endswith(".model"):
            tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
            return lambda text: tokenizer.encode(text or "")
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load_encoder
