import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cumulus.llm import quality
from cumulus.llm.quality import CLEAN, JUNK, SILENT, Texts, fit_quality, keep_quality, reliabilities, score_quality, votes
from tests.llm.tables import documents, odd_rows, words


def test_held_out_accuracy(spark, sf001):
    """The labels are only used here."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = score_quality(docs, fit_quality(docs)).join(labels, "doc_id").select("junk", "quality").collect()
    clean, junk = [r.junk < 0.5 for r in found if r.quality == 1], [r.junk >= 0.5 for r in found if r.quality == 0]
    assert len(clean) > 300 and np.mean(clean) >= 0.99
    assert len(junk) > 40 and np.mean(junk) >= 0.9


# ordinary sentences, made up for the test
CASELESS = {
    "ar": ["ذهب الولد إلى المدرسة في الصباح.", "هل قرأت الكتاب الجديد، أم لا؟", "كان الطقس جميلا والسماء صافية فوق المدينة.", "تعمل أختي في مكتبة كبيرة قرب النهر."],
    "fa": ["او هر روز به کتاب‌خانه می‌رود.", "آیا شما این خانه را می‌شناسید؟", "ما دیروز در باغ، زیر درخت‌ها نشسته بودیم.", "بچه‌ها با هم آواز می‌خوانند."],
    "he": ["הילד הלך לבית הספר בבוקר.", "האם קראת את הספר החדש, או לא?", "מזג האוויר היה נעים והשמיים היו בהירים.", "אחותי עובדת בספרייה גדולה ליד הנהר."],
    "hi": ["लड़का सुबह स्कूल में पढ़ने जाता है।", "क्या तुमने यह नई किताब पढ़ी है?", "शहर में आज मौसम अच्छा है और लोग बाहर घूम रहे हैं ।", "मेरी बहन नदी के पास रहती है।"],
    "ko": ["아이는 아침에 학교에 갔습니다.", "새 책을 읽어 보았습니까?", "오늘은 날씨가 맑고 하늘이 푸릅니다.", "누나는 강가의 큰 도서관에서 일합니다."],
    "zh": ["孩子早上去学校，下午回家。", "你读过这本2020年出版的新书吗？", "“今天天气很好，”她说，“我们去河边吧。”", "我姐姐在一个很大的图书馆工作。"],
    "th": ["เด็กไปโรงเรียนในตอนเช้า", "คุณอ่านหนังสือเล่มใหม่แล้วหรือยัง", "วันนี้อากาศดีและท้องฟ้าแจ่มใส", "พี่สาวของฉันทำงานในห้องสมุดใหญ่"],
}


def test_clean_texts_in_scripts_without_case_are_kept(spark, sf001):
    rng = random.Random(6)
    text = lambda said: " ".join(rng.sample(said, 4))
    held_out = [(f"{lang} {i}", text(said)) for lang, said in CASELESS.items() for i in range(20)]
    latin = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    mixed = latin.union(spark.createDataFrame([(text(said),) for said in CASELESS.values() for _ in range(60)], "text string"))
    for docs in (latin, mixed):
        found = score_quality(spark.createDataFrame(held_out, "name string, text string"), fit_quality(docs)).collect()
        assert [r.name for r in found if r.junk >= 0.5] == []


def test_junk_in_scripts_without_case_is_still_found():
    # deliberately corrupted text, made up for the test
    marked = " ".join(f"{word}$$$" for word in " ".join(CASELESS["ar"]).split())
    plain = " ".join(CASELESS["hi"])
    cast = votes(Texts.of(pa.array([marked, plain])))
    assert JUNK in cast[0] and CLEAN not in cast[0]
    assert CLEAN in cast[1] and JUNK not in cast[1]


def test_reliable_labellers_are_told_from_poor_ones():
    rng = np.random.default_rng(2)
    junk = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.85, 0.6])
    said = np.where(rng.random((len(junk), 4)) < right, junk[:, None], ~junk[:, None])
    votes = np.where(rng.random(said.shape) < 0.2, SILENT, np.where(said, JUNK, CLEAN))
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    accuracy, share, chance = reliabilities(patterns, counts.astype(float))
    assert np.abs(accuracy - right).max() < 0.03 and abs(share - 0.3) < 0.03
    assert ((chance[at.ravel()] > 0.5) == junk).mean() > 0.93


def test_sample_is_bounded_by_distinct_texts(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, None) for i in range(2000)] + [(i, "one very common text") for i in range(2000)] + [(i, words(rng, 12)) for i in range(2000)]
    fits = []
    fit = quality._fit
    monkeypatch.setattr(quality, "_fit", lambda *args: fits.append(args) or fit(*args))
    fit_quality(documents(spark, rows), sample_rows=200)
    labels, times = fits[0][3:5]
    # half of the texts are copies of one, so it counts for half of the sample
    assert 50 < len(labels) < 150 and sorted(times)[-2:] == [1, 100]


def test_odd_rows(spark):
    rows = odd_rows()
    docs = documents(spark, rows).withColumn("junk", F.lit("clash"))
    out = score_quality(docs, fit_quality(docs)).collect()
    assert len(out) == len(rows) and all(0 <= r.junk <= 1 for r in out)
    assert all(r.junk == 0 for r in out if not (r.text or "").strip())
    assert keep_quality(documents(spark, [])).count() == 0
