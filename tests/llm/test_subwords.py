import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from roostline.llm import jobs
from roostline.llm.subwords import Vocabulary, decode_ids, default_model, encode_texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def odd_texts():
    pick = random.Random(13)
    letters = "ab  ▁\n\t日é🤗<s>/\x00eth.1 e"
    texts = ["".join(pick.choice(letters) for _ in range(pick.choice([1, 5, 60, 300]))) for _ in range(300)]
    return [*texts, "a" * 5000, " " * 3000, "\n" * 99, "th" * 31 + "the", "", None]


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    texts = dict(enumerate(odd_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(3)
    encoded = encode_texts(docs)
    want = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in texts.items()}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in decode_ids(encoded).collect()} == {i: library.decode(ids) for i, ids in want.items()}


def test_any_ids_decode_as_in_the_library(library):
    own, pick = Vocabulary(default_model()), random.Random(7)
    spelled = own.byte_ids[[0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0xA4, 0x97, 0x20]].tolist()
    for _ in range(2000):
        rows = [[pick.choice([0, 1, 2, pick.randrange(32000), *spelled]) for _ in range(pick.randrange(7))] for _ in range(3)]
        encoded = pa.array([np.array(ids, "<u4").tobytes() for ids in rows])
        assert own.decode(encoded).to_pylist() == [library.decode(ids) for ids in rows]


def test_round_trip_job(spark, library, scratch):
    texts = {3: "Hello  world\n", 4: None, 5: ""}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.subword_round_trip(spark, scratch).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert got[i] == (len(ids), *digests)


def test_no_documents(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
