"""Token ids of long runs of one kind of character, against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from gridlake.llm.tokenizing import load_encoding, rank_file, token_ids


@pytest.fixture(scope="module")
def reference():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("run", [" " * 3000, "\n" * 1000, " \t\r\n" * 700, "　 " * 900, "\x1c" * 1500, " " * 999, "ab" * 3000, "0f" * 2000, "!" * 3000])
@pytest.mark.parametrize("text", ["{}", "a{}", "{}b", "a {}\nb", "one{}two{} {}", "a{}\x1cb", "a{}1"])
def test_ids_equal_the_tokenizers_library(reference, run, text):
    text = text.format(run, run, run)
    assert token_ids(load_encoding(rank_file()), text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_five_million_characters_of_one_kind(reference):
    for unit in (" ", "\n", "9f", "a", "-"):
        assert len(token_ids(load_encoding(rank_file()), "x" + unit * (5_000_000 // len(unit)) + "y")) > 1000
