import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm import token_files
from cumulus.llm.token_files import BLOCK, decode_block, decode_page, encode_page, read_token_files, write_token_files
from cumulus.llm.tokens import TOKENIZER_FILE
from tests.llm.tables import documents, odd_rows


@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**31, 2**32])
def test_pages_round_trip(top):
    rng = np.random.default_rng(top)
    for size in (0, 1, BLOCK - 1, BLOCK, 5 * BLOCK + 7):
        ids = rng.integers(0, top, size, dtype=np.uint32)
        ids[rng.random(size) < 0.02] = top - 1
        if size > BLOCK:
            ids[:BLOCK] //= 7  # a block with few large values
        page = encode_page(ids)
        assert np.array_equal(decode_page(page), ids)
        for block in range(-(-size // BLOCK)):
            assert np.array_equal(decode_block(page, block), ids[block * BLOCK : (block + 1) * BLOCK])


def test_outliers_do_not_widen_a_block():
    ids = np.arange(BLOCK, dtype=np.uint32) % 16
    plain = len(encode_page(ids))
    ids[7] = 49_000
    assert len(encode_page(ids)) == plain + 6


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "PAGE_IDS", 5000)
    rows = odd_rows()
    path = os.path.join(scratch, "ids")
    write_token_files(documents(spark, rows).withColumn("page", F.lit("clash")), path)
    out = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    at = 0
    for r in out:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    low = -(2**63)
    assert [r.doc_id for r in out] == sorted((d for d, _ in rows), key=lambda d: low if d is None else d)
    key = lambda pair: (low if pair[0] is None else pair[0], pair[1])
    expected = [(d, [*direct.encode(t or "", add_special_tokens=False).ids, 2]) for d, t in rows]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in out), key=key) == sorted(expected, key=key)


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "ids")
    write_token_files(documents(spark, []), path)
    assert read_token_files(spark, path).count() == 0
