import numpy as np
import pyarrow as pa

from tidemark.llm import words


def test_a_process_may_begin_with_an_empty_text(monkeypatch):
    monkeypatch.setattr(words._powers, "__defaults__", ({},))
    assert len(words.block_words(next(words.text_blocks(pa.array([None, ""])))).hash) == 0


def test_letters_decide_where_words_end():
    block = next(words.text_blocks(pa.array(["Well-Known, isn't it?", "it?"])))
    spaces = np.ones(256, bool)
    spaces[32] = False
    found = words.block_words(block, spaces)
    assert words.word_texts(block, found.start, found.end).to_pylist() == ["well-known,", "isn't", "it?", "it?"]
    assert found.hash[2] == found.hash[3] != found.hash[1]
    assert len(words.block_words(block).hash) == 6
