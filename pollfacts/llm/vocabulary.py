"""Where the vocabulary files of tokenizers lie."""

from __future__ import annotations

import os


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
