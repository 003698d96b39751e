import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus.llm.exact_dedup import drop_copies, label_copies
from tests.llm.tables import documents, odd_rows


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        for i, (_, _, doc_id) in enumerate(members):
            out.append((doc_id, members[0][2], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.length(text).cast("string")], ids=["md5", "colliding hash"])
def test_same_groups_as_brute_force(spark, content_hash):
    rows = [*odd_rows(), (900, " one "), (901, "o n\ne"), (902, "a  very\tcommon text "), (903, "one two"), (904, "two one")]
    out = [tuple(r) for r in label_copies(documents(spark, rows).withColumn("hash", F.lit(1)), content_hash).collect()]
    assert sorted(out, key=str) == sorted(brute(rows), key=str)


def test_dropping_keeps_one_whole_row_of_each_group(spark):
    rows = odd_rows()
    docs = documents(spark, rows).withColumn("row", F.lit("clash")).withColumn("bare", F.lit("clash"))
    out = drop_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id for r in out.collect()), key=str) == sorted((r[0] for r in brute(rows) if r[3]), key=str)


def test_empty_table(spark):
    assert label_copies(documents(spark, [])).count() == 0
    assert drop_copies(documents(spark, [])).count() == 0
