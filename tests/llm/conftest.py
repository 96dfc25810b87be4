import os

import pytest
from tokenizers import Tokenizer

from quotekeep.llm import frames
from quotekeep.llm.queries import TOKENIZER_FILE
from quotekeep.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["broadcast", "filtered shuffle", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Parametrize a test over the broadcast, Bloom-filtered shuffle and plain shuffle join strategies."""
    if request.param != "broadcast":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "USEFUL_KEYS", -1)
    return request.param
