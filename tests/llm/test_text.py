from __future__ import annotations

import pyarrow as pa

from paddock.llm.text import Block, covered, per_block, split_rows, text_array, windows


def test_words_do_not_cross_texts_and_keep_their_rows():
    block = Block(text_array(pa.array(["ab  c", None, "", "d\te", "f"])))
    start, stop = block.words()
    assert [bytes(block.data[a:b]) for a, b in zip(start, stop)] == [b"ab", b"c", b"d", b"e", b"f"]
    assert block.row_of(start).tolist() == [0, 0, 3, 3, 4]


def test_equal_words_have_equal_hashes_wherever_they_stand():
    block = Block(text_array(pa.array(["same other same", "xx same"])))
    h = block.hashes(*block.words()).tolist()
    assert h[0] == h[2] == h[4] and len(set(h)) == 3


def test_windows_mark_those_that_cross_texts():
    block = Block(text_array(pa.array(["a b c", "a b c"])))
    start, stop = block.words()
    h, whole = windows(block.hashes(start, stop), block.row_of(start), 2)
    assert whole.tolist() == [True, True, False, True, True] and h[0] == h[3] and h[1] == h[4]


def test_covered_marks_whole_windows():
    import numpy as np
    assert covered(np.array([1, 2]), 2, 5).tolist() == [False, True, True, True, False]


def test_blocks_hold_every_row_once():
    texts = text_array(pa.array(["aaaa", "bb", "", "c" * 50, None, "d"]))
    assert [len(p) for p in split_rows(texts, 6)] == [3, 1, 2]
    assert per_block(lambda t: t, 6)(texts).to_pylist() == texts.to_pylist()
    assert len(per_block(lambda t: t)(pa.array([], pa.string()))) == 0
