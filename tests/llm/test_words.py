import random

import pyarrow as pa

from roostline.llm import words


def plain_words(text):
    return (text or "").encode().lower().split()


def test_hashes_follow_words_and_texts():
    texts = ["a b  c", "", "A B c d", None, " x", " ", "ab", "abab ab", "é b É"]
    found, begins = words.word_hashes(pa.array(texts))
    assert [int(b - a) for a, b in zip(begins[:-1], begins[1:])] == [len(plain_words(t)) for t in texts]
    names = [w for t in texts for w in plain_words(t)]
    assert len(set(found.tolist())) == len(set(names))
    assert len(set(zip(names, found.tolist()))) == len(set(names))


def test_blocks_do_not_change_hashes(monkeypatch):
    pick = random.Random(3)
    texts = ["".join(pick.choice("ab é\n") for _ in range(pick.randint(0, 60))) for _ in range(200)]
    whole = words.word_hashes(pa.array(texts))
    monkeypatch.setattr(words, "BLOCK_BYTES", 16)
    cut = words.word_hashes(pa.array(texts))
    assert all((a == b).all() for a, b in zip(whole, cut))


def test_shingle_sets_have_the_sizes_of_plain_ones():
    pick = random.Random(4)
    texts = [" ".join(pick.choice("abc") for _ in range(pick.randint(0, 12))) for _ in range(300)]
    for text, found in zip(texts, words.shingle_sets(pa.array(texts), 3)):
        own = plain_words(text)
        assert len(found) == (len({tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))}) if own else 0)
