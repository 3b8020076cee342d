import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roostline.llm.packing import PackingParams, pack

SCHEMA = "doc_id long, text string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_give_back_every_document(spark, tokenizer):
    pick = random.Random(8)
    texts = {i: "".join(pick.choice("ab cé\n1.") for _ in range(pick.choice([0, 3, 40, 900]))) for i in range(60)}
    texts |= {100: None, 101: "x <|endoftext|> y<|endoftext|>\n <|endoftext|", 102: "<|endoftext|>"}
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], SCHEMA).repartition(5)
    pieces = pack(docs, PackingParams(length=64)).collect()

    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length
        own, sequence = by_doc.setdefault(p.doc_id, []), by_sequence.setdefault(p.sequence_id, [])
        assert (p.start, p.offset) == (len(own), len(sequence))
        own += ids
        sequence += ids
    assert by_doc == {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t in texts.items()}
    assert all(p.doc_tokens == len(by_doc[p.doc_id]) for p in pieces)
    sizes = [len(by_sequence[i]) for i in range(len(by_sequence))]
    assert set(sizes[:-1]) == {64} and 0 < sizes[-1] <= 64


def test_no_documents_make_no_pieces(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
