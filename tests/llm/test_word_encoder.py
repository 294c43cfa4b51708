"""Tokens joined word by word equal those of the whole text."""

import os
import struct

from chainlens.llm import tokens


def test_words_give_the_tokens_of_the_text():
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tokens._id_bytes,
                                 remembered=6)
    # Made-up texts: control characters, special strings, lone accents, repeated words.
    for text in ["one two one three", "", "a\x01b \x01 c \x01\x01", "x<|endoftext|>y don't ́a z",
                 "one four five six", "two seven seven été, 1234!"]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(encoder(text.encode().split())) == struct.pack(f"<{len(ids)}I", *ids)
