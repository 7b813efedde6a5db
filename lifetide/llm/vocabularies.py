"""Where tokenizer vocabularies lie."""

from __future__ import annotations

import os


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the path of the tokenizer, or set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
