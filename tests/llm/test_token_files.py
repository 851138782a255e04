import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD, documents
from tierline.llm.token_files import TextEncoder, pack, read_tokens, unpack, write_tokens
from tierline.llm.vocabulary import load, tokenizer_spec


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec(None, "byte_bpe_50k.json")


def test_encoder_equals_tokenizer_on_random_text(spec):
    chars, pick = "ab'st .,!\n\t\r\v\x1c\x1f\x85\xa0\u2003\u200b\u3000é漢9²<|>", random.Random(3)
    texts = ["".join(pick.choices(chars, k=pick.randrange(40))) for _ in range(3000)] + [t for t in ODD if t]
    expected = [np.array(load(spec).encode(t, add_special_tokens=False).ids, "<u4").tolist() for t in texts]
    assert [ids.tolist() for ids in TextEncoder(spec)(pa.array(texts))] == expected


@pytest.mark.parametrize("ids", [[7], [0, 2**32 - 1] * 300, list(range(1000)), [5] * 256, [3] * 255 + [60000] * 2])
def test_pack_round_trip(ids):
    ids = np.array(ids, np.uint32)
    segment = pack(ids)
    assert (unpack(segment)[: len(ids)] == ids).all()
    assert (unpack(segment, len(ids) // 2, len(ids)) == ids[len(ids) // 2 :]).all()


def test_files_return_every_document_in_order(spark, spec, scratch):
    texts = [*ODD, "long text " * 60_000, *ODD]
    docs = documents(spark, texts).repartition(5)
    write_tokens(docs, f"{scratch}/tokens", spec, end_id=2)
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect())
    start = 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        ids = [*load(spec).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, spec, scratch):
    write_tokens(documents(spark, []), f"{scratch}/tokens", spec, end_id=2)
    assert read_tokens(spark, f"{scratch}/tokens").collect() == []
