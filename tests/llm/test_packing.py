import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm.packing import Limits, Packer, pack_texts
from cumulus.llm.tokens import TOKENIZER_FILE
from tests.llm.tables import documents, odd_rows


def check_sequences(pieces, limits):
    """Pieces: (example, start, length, loss, sequence, offset)."""
    sequences = defaultdict(list)
    for _, _, length, loss, sequence, offset in pieces:
        assert length > 0
        sequences[sequence].append((offset, length, loss))
    for rows in sequences.values():
        rows.sort()
        ends = np.cumsum([r[1] for r in rows])
        assert [r[0] for r in rows] == [0, *ends[:-1]]
        assert ends[-1] <= limits.tokens and len(rows) <= limits.segments and sum(r[2] for r in rows) <= limits.loss_tokens
        assert ends[-1] == limits.tokens or ends[-1] & (ends[-1] - 1) == 0


@pytest.mark.parametrize("limits", [Limits(64, 8, 64), Limits(64, 3, 20), Limits(1, 1, 1), Limits(100, 50, 30)])
def test_each_token_once_and_all_limits_kept(limits):
    rng = random.Random(1)
    packer, sizes, pieces = Packer(limits), {}, []
    for batch in range(5):
        rows = []
        for i in range(300):
            size = rng.choice([0, 1, 2, 5, 30, 64, 200])
            sizes[batch * 300 + i] = (size, prompt := rng.randrange(size + 1))
            rows.append((batch * 300 + i, 0, size, prompt))
        packer.add(np.array(rows))
        pieces += packer.fill(last=batch == 4).tolist()
    check_sequences(pieces, limits)
    found = defaultdict(list)
    for example, start, length, loss, _, _ in pieces:
        found[example].append((start, length))
        assert loss == max(0, start + length - max(start, sizes[example][1]))
    for example, (size, _) in sizes.items():
        at = 0
        for start, length in sorted(found[example]):
            assert start == at
            at += length
        assert at == size


@pytest.mark.parametrize("segments, full", [(4096, 4096), (1024, 3072)])
def test_short_examples_fill_their_sequences(segments, full):
    limits = Limits(4096, segments, 4096)
    packer, pieces = Packer(limits), []
    for batch in range(10):
        packer.add(np.array([(batch * 600 + i, 0, 3, 0) for i in range(600)]))
        pieces += packer.fill(last=batch == 9).tolist()
    check_sequences(pieces, limits)
    assert sum(p[2] for p in pieces) == 18_000
    lengths = np.bincount([p[4] for p in pieces], weights=[p[2] for p in pieces])
    # a sequence that can't be filled is cut at powers of two, and only the last one is shorter
    whole = {4096: [4096.0], 3072: [2048.0, 1024.0]}[full]
    assert lengths[: 18_000 // full * len(whole)].tolist() == whole * (18_000 // full)


def test_texts_come_back_from_their_pieces(spark):
    rows = odd_rows()
    out = pack_texts(documents(spark, rows).repartition(3).withColumn("length", F.lit("clash")), Limits(512, 20, 512)).collect()
    check_sequences([(r.doc_id, r.start, r.length, r.loss_tokens, r.sequence_id, r.offset) for r in out], Limits(512, 20, 512))
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected, found = defaultdict(int), defaultdict(int)
    for doc_id, text in rows:
        for at, number in enumerate([*direct.encode(text or "", add_special_tokens=False).ids, 2]):
            expected[doc_id, at, number] += 1
    for r in out:
        for at, number in enumerate(np.frombuffer(r.ids, "<u4").tolist()):
            found[r.doc_id, r.start + at, number] += 1
    assert found == expected


def test_prompts_bear_no_loss(spark):
    # made-up instruction data
    rows = spark.createDataFrame([(1, "say hello", "hello there"), (2, None, "fine"), (3, "only asked", None)], "doc_id bigint, prompt string, text string")
    out = pack_texts(rows, prompt="prompt").groupBy("doc_id").agg(F.sum("length"), F.sum("loss_tokens")).orderBy("doc_id").collect()
    assert [tuple(r) for r in out] == [(1, 5, 3), (2, 2, 2), (3, 3, 1)]


def test_empty_table(spark):
    assert pack_texts(documents(spark, [])).count() == 0
