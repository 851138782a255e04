import hashlib
import random

import numpy as np
import pytest

from tests.llm.rows import ODD, documents
from tierline.llm import word_bpe
from tierline.llm.vocabulary import load, tokenizer_spec


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec(None, "word_bpe_49k.json")


@pytest.mark.parametrize("block_bytes", [500, 32_000_000])
def test_ids_and_texts_equal_the_tokenizers(spark, spec, monkeypatch, block_bytes):
    monkeypatch.setattr(word_bpe, "BLOCK_BYTES", block_bytes)
    pick = random.Random(6)
    chars = "ab'st .,!\n\t\r\v\x1c\x1f\x85\xa0\u2003\u200b\u3000\u0301İΣé漢9²<|>"
    texts = [*ODD, "LONG text. " * 50_000] + ["".join(pick.choices(chars, k=pick.randrange(60))) for _ in range(400)]
    rows = sorted(word_bpe.encode_and_decode(documents(spark, texts).repartition(3), spec).collect())
    digests = sorted(word_bpe.encode_digests(documents(spark, texts), spec).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, digest, text in zip(rows, digests, texts, strict=True):
        ids = load(spec).encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded.decode() == load(spec).decode(ids, skip_special_tokens=False)
        assert digest.ids_sha256 == hashlib.sha256(row.ids).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded).hexdigest()


def test_empty_table(spark, spec):
    assert word_bpe.encode_and_decode(documents(spark, []), spec).collect() == []
    assert word_bpe.encode_digests(documents(spark, [None, ""]), spec).count() == 2
