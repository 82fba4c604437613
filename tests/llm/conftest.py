import os
from pathlib import Path

import pytest

from tripflow.llm.recipe import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            f"TOKENIZER_DIR does not name the folder that holds {TOKENIZER_FILE}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
