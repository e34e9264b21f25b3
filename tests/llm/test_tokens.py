"""Token ids put together from cached pieces equal those of the tokenizer."""

from array import array

import pytest
from tokenizers import Tokenizer

from shopworks.llm.tokens import TextEncoder, tokenizer_path

# Made up for the test: white space of all kinds, control tokens and characters, other scripts.
TEXTS = [
    "One word, two words. It's one  word", " one", "one ", " ", "  ", "\n", "a\n b\tc \n\n d", "tail\n", "x\x1ey \x1f z", "a\x00b _c__ d_1",
    "café naïve façade İ", "你好 world", "end<|endoftext|> of", "10 0 200, 3.50", "'s 'll we've 'S", None, "", "one one one",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(name):
    path = tokenizer_path(name)
    plain = Tokenizer.from_file(path)
    expected = [array("I", plain.encode(x or "", add_special_tokens=False).ids).tobytes() for x in TEXTS]
    encoder = TextEncoder(path)
    assert encoder.encode(TEXTS) == expected
    encoder.MOST_PIECES, encoder.MOST_CHARACTERS = 5, 10
    assert encoder.encode(TEXTS * 2) == expected * 2
    assert encoder.encode([]) == []


def test_pieces_in_use_outlast_a_full_cache(monkeypatch):
    encoder, seen = TextEncoder(tokenizer_path("byte_bpe_50k.json")), []
    encoder.MOST_PIECES = 10
    encoder.encode(["some common words"])
    encoder.encode([" ".join(f"rare{'abcdefghij'[i]}" for i in range(10))])
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: seen.extend(texts) or encode(texts))
    encoder.encode(["more common; words!"])
    assert seen and not any("common" in x or "words" in x for x in seen)
